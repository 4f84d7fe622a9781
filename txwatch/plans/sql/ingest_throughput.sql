SELECT hour_start, count(*) AS message_count, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
       max(in_second) AS peak_per_second,
       first(msg_partition ORDER BY in_partition DESC, msg_partition) AS busiest_partition,
       max(in_partition) / count(*) AS busiest_share
FROM (
    SELECT *, date_trunc('hour', broker_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(*) OVER (PARTITION BY date_trunc('second', broker_time)) AS in_second,
           count(*) OVER (PARTITION BY hour_start, msg_partition) AS in_partition
    FROM raw_messages
)
GROUP BY hour_start
