-- Every landed row in standard form, beside the row as it was sent.
SELECT nullif(trim(COLUMNS(['transaction_id', 'account_id', 'customer_name', 'merchant_name', 'location_city',
                            'location_country', 'device_id', 'ip_address']), E' \t\r\n'), ''),
       upper(nullif(trim(COLUMNS(['currency', 'transaction_type', 'channel', 'merchant_category', 'status']),
                         E' \t\r\n'), '')),
       cents AS amount,
       CASE WHEN abs(sent.latitude) <= 90 AND abs(sent.longitude) <= 180 THEN COLUMNS(['latitude', 'longitude']) END,
       event_time, transaction_date, ingested_at,
       (sent.account_id, sent.customer_name, sent.amount, sent.currency, sent.transaction_type, sent.channel,
        sent.merchant_name, sent.merchant_category, sent.location_city, sent.location_country, sent.latitude,
        sent.longitude, sent.timestamp, sent.status, sent.device_id, sent.ip_address) AS as_sent
FROM {scored_rows} sent
