SELECT transaction_date, location_country, channel, merchant_category, count(*) AS txn_count,
       count(*) FILTER (is_fraud_suspect) AS fraud_count, avg(is_fraud_suspect::INT) AS fraud_rate
FROM {checked_rows} WHERE copy_no = 1 AND failures = [] GROUP BY ALL
