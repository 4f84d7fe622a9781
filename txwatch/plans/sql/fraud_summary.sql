SELECT ['detail', 'channel', NULL, 'total'][grouping(channel, risk_level) + 1] AS grain, channel, risk_level,
       count(*) AS txn_count, count(*) FILTER (is_fraud_suspect) AS fraud_count,
       count(DISTINCT account_id) AS account_count, avg(is_fraud_suspect::INT) AS fraud_rate
FROM {payments} GROUP BY ROLLUP (channel, risk_level)
