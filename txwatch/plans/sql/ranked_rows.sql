-- The scored rows, numbered in the order that decides among copies.
SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at, account_id, customer_name, amount, currency, transaction_type, channel, merchant_name,
             merchant_category, location_city, location_country, latitude, longitude, timestamp, status, device_id,
             ip_address
) AS copy_no
FROM {scored_rows}
