SELECT *, last_offset - first_offset + 1 AS lost_count
FROM (
    SELECT 'gap' AS kind, NULL AS sink, msg_partition,
           lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) + 1 AS first_offset,
           msg_offset - 1 AS last_offset
    FROM raw_messages
    UNION ALL
    SELECT 'expired', sink, msg_partition, next_offset, min(msg_offset) - 1
    FROM {latest_commits} JOIN raw_messages USING (msg_partition) GROUP BY sink, msg_partition, next_offset
)
WHERE first_offset <= last_offset
