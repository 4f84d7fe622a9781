SELECT transaction_id, paid.account_id, event_time, change_id,
       CASE WHEN paid.account_id IS NOT NULL AND event_time IS NOT NULL THEN state IS NOT NULL END AS account_existed,
       state.segment, state.home_country, state.account_status
FROM {payments} paid LEFT JOIN {account_states} known
    ON paid.account_id = known.account_id AND coalesce(ts_ms * 1000, epoch_us(event_time)) <= epoch_us(event_time)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_id DESC NULLS LAST) = 1
