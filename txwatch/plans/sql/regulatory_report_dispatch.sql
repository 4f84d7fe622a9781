SELECT transaction_date, location_country, currency, transaction_type, count(*) AS txn_count,
       sum(cents)::DECIMAL(28, 2) AS total_amount, max(cents) AS max_amount,
       count(*) FILTER (is_fraud_suspect) AS suspect_count, count(DISTINCT account_id) AS account_count
FROM {payments} GROUP BY ALL
