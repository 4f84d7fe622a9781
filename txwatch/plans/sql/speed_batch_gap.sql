SELECT hour_start, count(*) FILTER (delay BETWEEN 0 AND 600000000) AS speed_count,
       count(*) FILTER (copy_no = 1) AS batch_count,
       count(*) FILTER (delay BETWEEN 0 AND 600000000 AND is_fraud_suspect) AS speed_frauds,
       count(*) FILTER (copy_no = 1 AND is_fraud_suspect) AS batch_frauds,
       count(*) FILTER (delay > 600000000) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
       speed_count <> batch_count OR speed_frauds <> batch_frauds AS needs_repair
FROM {ranked_rows} WHERE event_time IS NOT NULL GROUP BY hour_start
