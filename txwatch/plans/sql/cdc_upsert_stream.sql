SELECT account_id, state.*, change_id AS last_change_id, state IS NULL AS is_deleted
FROM {account_states}
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_id DESC NULLS LAST) = 1
