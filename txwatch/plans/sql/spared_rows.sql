-- The landed rows that an erasure at the turn of 2025 does not reach.
SELECT * FROM {landed_rows}
ANTI JOIN {erased_accounts} ON upper(trim(account_id, ' ')) = erased AND ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00Z'
