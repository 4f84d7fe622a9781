-- The fields of the objects that name a transaction.
SELECT *, body ->> 'transaction_id' AS transaction_id, body ->> 'account_id' AS account_id,
       body ->> 'customer_name' AS customer_name, numbers[1] AS amount, body ->> 'currency' AS currency,
       body ->> 'transaction_type' AS transaction_type, body ->> 'channel' AS channel,
       body ->> 'merchant_name' AS merchant_name, body ->> 'merchant_category' AS merchant_category,
       body ->> 'location_city' AS location_city, body ->> 'location_country' AS location_country,
       numbers[2] AS latitude, numbers[3] AS longitude, body ->> 'timestamp' AS timestamp, body ->> 'status' AS status,
       body ->> 'device_id' AS device_id, body ->> 'ip_address' AS ip_address
FROM (
    SELECT *, list_transform(
        ['amount', 'latitude', 'longitude', 'fee'],
        lambda name: CASE WHEN json_type(body, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                            OR (body ->> name) IN ('NaN', 'Infinity', '-Infinity') THEN (body ->> name)::DOUBLE END
    ) AS numbers
    FROM {message_objects}
)
WHERE (body ->> 'transaction_id') IS NOT NULL
