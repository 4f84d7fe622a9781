-- All but the partition and the spelling of the value.
SELECT 'raw-transactions' AS topic, account_id AS msg_key, * EXCLUDE (ingested_at) FROM transactions
