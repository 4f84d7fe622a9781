SELECT hour_start, location_country, channel, merchant_category, count(*) AS txn_count,
       count(*) FILTER (is_fraud_suspect) AS fraud_count, avg(is_fraud_suspect::INT) AS fraud_rate
FROM {payments} WHERE event_time IS NOT NULL GROUP BY ALL
