SELECT sink, msg_partition, end_offset, next_offset,
       greatest(end_offset - coalesce(next_offset, start_offset), 0) AS lag, lag > 10000 AS alert
FROM (
    SELECT msg_partition, min(msg_offset) AS start_offset, max(msg_offset) + 1 AS end_offset,
           unnest((SELECT list(DISTINCT sink) FROM consumer_commits)) AS sink
    FROM raw_messages GROUP BY msg_partition
)
LEFT JOIN {latest_commits} USING (sink, msg_partition)
