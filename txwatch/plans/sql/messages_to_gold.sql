SELECT msg_partition, msg_offset, transaction_id,
       CASE WHEN transaction_id IS NULL THEN 'unparsed'
            WHEN failures <> [] THEN 'quarantined'
            WHEN row_number() OVER (
                PARTITION BY transaction_id, failures ORDER BY broker_time, msg_partition, msg_offset
            ) > 1 THEN 'duplicate'
            WHEN is_fraud_suspect THEN 'alert' ELSE 'clear' END AS fate,
       CASE WHEN fate IN ('alert', 'clear') THEN checked.risk_level END AS risk_level
FROM raw_messages LEFT JOIN {checked_rows: landed_rows = parsed_messages} checked USING (msg_partition, msg_offset)
