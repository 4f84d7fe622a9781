SELECT transaction_date, location_country, channel, merchant_category, count(*) AS txn_count,
       count(*) FILTER (is_fraud_suspect) AS fraud_count,
       max(max(load_date)) OVER (PARTITION BY transaction_date) >= DATE '2025-02-01' AS refreshed
FROM {payments} WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, location_country, channel, merchant_category
