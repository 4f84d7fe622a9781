SELECT *, (epoch_us(as_of) - epoch_us(newest_event)) / 1e6 AS age_seconds, coalesce(age_seconds > 300, true) AS stale
FROM (
    SELECT channel, max(max(ingested_at)) OVER () AS as_of, max(event_time) FILTER (delay >= 0) AS newest_event
    FROM {timed_rows} GROUP BY channel
)
