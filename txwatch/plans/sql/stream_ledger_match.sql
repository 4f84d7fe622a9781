SELECT paid.transaction_id, paid.account_id, event_time, entry_id, booked_at
FROM {on_time_rows} paid LEFT JOIN ledger_entries booked
    ON paid.transaction_id = booked.transaction_id AND abs(epoch_us(booked_at) - epoch_us(event_time)) <= 3600000000
