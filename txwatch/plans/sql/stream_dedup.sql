SELECT transaction_id, event_time, account_id, amount, status FROM {on_time_rows}
QUALIFY copy_no = min(copy_no) OVER (PARTITION BY transaction_id, event_time)
