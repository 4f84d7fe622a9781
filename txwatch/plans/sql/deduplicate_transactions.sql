SELECT COLUMNS(['transaction_id', 'account_id', 'customer_name', 'amount', 'currency', 'transaction_type', 'channel',
                'merchant_name', 'merchant_category', 'location_city', 'location_country', 'latitude', 'longitude',
                'timestamp', 'status', 'device_id', 'ip_address', 'ingested_at']),
       count(*) OVER (PARTITION BY transaction_id) AS copies
FROM {ranked_rows}
QUALIFY copy_no = 1
