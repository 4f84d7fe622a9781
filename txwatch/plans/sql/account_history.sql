SELECT account_id, (count(state) OVER life)::INT AS version_no, state.*, ts_ms AS valid_from_ms,
       lead(ts_ms) OVER life AS valid_to_ms, valid_to_ms IS NULL AS is_current
FROM (
    SELECT * FROM {account_states}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY change_id NULLS FIRST)
)
WINDOW life AS (PARTITION BY account_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
