SELECT DISTINCT account_id, transaction_date, count(*) OVER period AS txn_count_30d,
       count(*) FILTER (is_fraud_suspect) OVER period AS suspect_count_30d,
       (sum(risk_score) OVER period)::BIGINT AS risk_points_30d, risk_points_30d / (3 * txn_count_30d) AS risk_30d
FROM {payments} WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW period AS (
    PARTITION BY account_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
)
