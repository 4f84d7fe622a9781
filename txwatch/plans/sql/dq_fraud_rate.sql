SELECT transaction_date, count(*) AS txn_count, count(*) FILTER (is_fraud_suspect) AS fraud_count,
       fraud_count / txn_count AS fraud_rate,
       CASE WHEN fraud_count * 100 < txn_count THEN 'low' WHEN fraud_count * 10 > txn_count THEN 'high' ELSE 'ok' END
           AS verdict
FROM {payments} WHERE transaction_date IS NOT NULL GROUP BY transaction_date
