WITH conforming AS (
    FROM {scored_rows: landed_rows = parsed_messages} ANTI JOIN {stream_dead_letters} USING (msg_partition, msg_offset)
), repaired AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, msg_partition, msg_offset) = 1
              AND transaction_id NOT IN (SELECT transaction_id FROM conforming) AS lands
    FROM {scored_rows: landed_rows = repaired_letters}
), counts AS (
    SELECT transaction_id, count(*) AS bronze_rows, count(*) FILTER (is_fraud_suspect) AS alert_rows
    FROM (FROM conforming UNION ALL BY NAME FROM repaired WHERE lands) GROUP BY ALL
)
SELECT msg_partition, msg_offset, reason,
       CASE lands WHEN true THEN 'replayed' WHEN false THEN 'duplicate' ELSE 'unrepaired' END AS outcome,
       transaction_id, amount, bronze_rows, alert_rows
FROM {stream_dead_letters} LEFT JOIN repaired USING (msg_partition, msg_offset) LEFT JOIN counts USING (transaction_id)
