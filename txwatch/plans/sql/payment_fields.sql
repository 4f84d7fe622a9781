-- The fields of a payment, in table order.
SELECT unnest(names) AS field_name, generate_subscripts(names, 1) AS field_no
FROM (
    SELECT ['transaction_id', 'account_id', 'customer_name', 'amount', 'currency', 'transaction_type', 'channel',
            'merchant_name', 'merchant_category', 'location_city', 'location_country', 'latitude', 'longitude',
            'timestamp', 'status', 'device_id', 'ip_address'] AS names
)
