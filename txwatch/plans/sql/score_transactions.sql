-- All but the time of processing.
SELECT * EXCLUDE (ingested_at, transaction_date, hour_start, load_date, delay, cents), 1 AS txn_count_5min
FROM {scored_rows}
