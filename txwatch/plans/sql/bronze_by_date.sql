SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month, day(transaction_date)::INT AS day,
       count(*) AS row_count, count(DISTINCT transaction_id) AS id_count,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM {timed_rows} GROUP BY transaction_date
