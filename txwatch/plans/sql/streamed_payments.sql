-- The payments that the history streams accept.
SELECT * FROM {on_time_rows} WHERE account_id IS NOT NULL
QUALIFY copy_no = min(copy_no) OVER (PARTITION BY transaction_id, account_id, event_time)
