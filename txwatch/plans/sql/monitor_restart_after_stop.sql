SELECT transaction_id, count(*) FILTER (early) AS bronze_rows_at_stop,
       count(*) FILTER (early AND is_fraud_suspect) AS alert_rows_at_stop,
       count(*) AS bronze_rows, count(*) FILTER (is_fraud_suspect) AS alert_rows
FROM {scored_messages}
JOIN (SELECT *, broker_time < TIMESTAMPTZ '2025-03-15 00:00:00+00' AS early FROM raw_messages)
    USING (msg_partition, msg_offset)
GROUP BY ALL
