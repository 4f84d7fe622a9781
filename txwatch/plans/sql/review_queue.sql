SELECT transaction_date,
       (row_number() OVER (
           PARTITION BY transaction_date ORDER BY round(fraud_score, 6) DESC, transaction_id
       ))::INT AS queue_position,
       transaction_id, account_id, fraud_score, count(*) OVER (PARTITION BY transaction_date) AS waiting_count
FROM {payment_features} WHERE fraud_score BETWEEN 0.4 AND 0.7 AND transaction_date IS NOT NULL
QUALIFY queue_position <= 5
