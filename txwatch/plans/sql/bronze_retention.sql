SELECT transaction_id, account_id, timestamp, ingested_at, coalesce(transaction_date, load_date) AS retention_date
FROM {timed_rows}
QUALIFY retention_date >= max(load_date) OVER () - 90
