SELECT transaction_id, timestamp, event_time, transaction_date FROM {timed_rows}
