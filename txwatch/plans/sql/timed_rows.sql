-- Every landed row with its event time. Text without an offset is UTC.
SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS transaction_date,
       date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS load_date,
       epoch_us(ingested_at) - epoch_us(event_time) AS delay
FROM (
    SELECT *, CASE WHEN regexp_matches(timestamp, ':\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\s*$')
                   THEN TRY_CAST(timestamp AS TIMESTAMPTZ)
                   WHEN regexp_matches(timestamp, '^\s*\d{4}-')
                   THEN TRY_CAST(timestamp AS TIMESTAMP) AT TIME ZONE 'UTC' END AS event_time
    FROM {landed_rows}
)
