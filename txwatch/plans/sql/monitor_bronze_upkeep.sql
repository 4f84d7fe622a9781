SELECT transaction_id, account_id, amount, timestamp, year(transaction_date)::INT AS year,
       month(transaction_date)::INT AS month, day(transaction_date)::INT AS day
FROM (FROM {timed_rows} UNION ALL BY NAME FROM {timed_rows: landed_rows = parsed_messages})
WHERE coalesce(transaction_date, load_date) >= DATE '2025-03-15' - 90
   OR (msg_offset IS NOT NULL AND load_date >= DATE '2025-03-15')
