SELECT transaction_id, account_id, amount, currency, timestamp, failures <> [] AS quarantined,
       nullif(array_to_string(failures, ','), '') AS reasons
FROM {checked_rows}
