SELECT *, alert AND NOT lag(alert, 1, false) OVER (
    PARTITION BY sink, msg_partition ORDER BY committed_at, commit_id
) AS alert_begins
FROM (
    SELECT commit_id, sink, commits.msg_partition, committed_at, max(msg_offset) + 1 AS end_offset,
           if(end_offset < next_offset, 0, end_offset - next_offset) AS lag, coalesce(lag > 10000, false) AS alert
    FROM consumer_commits commits
    LEFT JOIN raw_messages log ON log.msg_partition = commits.msg_partition AND broker_time <= committed_at
    GROUP BY commit_id, sink, commits.msg_partition, committed_at, next_offset
)
