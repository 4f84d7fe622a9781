-- Where each sink stands in each partition.
SELECT sink, msg_partition, last(next_offset ORDER BY committed_at, commit_id) AS next_offset
FROM consumer_commits GROUP BY ALL
