-- Silver in the shape of landed rows.
SELECT * EXCLUDE (event_time, transaction_date) REPLACE (amount::DOUBLE AS amount),
       (event_time AT TIME ZONE 'UTC')::VARCHAR AS timestamp
FROM {silver_build}
