-- The true counts that the sketches estimate.
SELECT DISTINCT transaction_date, channel, count(DISTINCT account_id) OVER period AS active_accounts,
       count(DISTINCT CASE WHEN is_fraud_suspect THEN account_id END) OVER period AS suspect_accounts
FROM {scored_rows} WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW period AS (
    PARTITION BY channel ORDER BY transaction_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
)
