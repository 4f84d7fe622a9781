SELECT hour_start, alert_count, measured_count, on_target_count, sorted[(measured_count + 1) // 2] AS p50_seconds,
       sorted[(99 * measured_count + 99) // 100] AS p99_seconds, sorted[-1] AS max_seconds,
       coalesce(p99_seconds > 5, false) AS too_slow
FROM (
    SELECT to_timestamp(processed // 3600000000 * 3600) AS hour_start, count(*) AS alert_count,
           count(*) FILTER (latency >= 0) AS measured_count,
           count(*) FILTER (latency >= 0 AND latency < 2) AS on_target_count,
           list(latency ORDER BY latency) FILTER (latency >= 0) AS sorted
    FROM (
        SELECT (epoch_us(ingested_at) // 10000000 + 1) * 10000000 AS processed,
               (processed - epoch_us(event_time)) / 1e6 AS latency
        FROM {scored_rows: landed_rows = parsed_messages} WHERE is_fraud_suspect
    )
    GROUP BY ALL
)
