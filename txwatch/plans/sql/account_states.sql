-- The snapshot's rows, and the state that each effective change leaves.
SELECT account_id, NULL::BIGINT AS change_id, NULL::BIGINT AS ts_ms,
       struct_pack(customer_name, segment, home_country, account_status, opened_on) AS state
FROM accounts
UNION
SELECT account_id, change_id, ts_ms, CASE WHEN op <> 'd' THEN row_after END
FROM account_changes WHERE op = 'd' OR op IN ('c', 'u', 'r') AND row_after IS NOT NULL
