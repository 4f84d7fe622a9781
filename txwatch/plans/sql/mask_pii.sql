SELECT * EXCLUDE (ingested_at) REPLACE (
    sha256('example-salt:' || account_id) AS account_id,
    CASE WHEN customer_name IS NOT NULL THEN '***' END AS customer_name,
    sha256('example-salt:' || device_id) AS device_id,
    CASE WHEN regexp_full_match(ip_address, '([0-9]{1,3}\.){3}[0-9]{1,3}')
          AND list_max(TRY_CAST(string_split(ip_address, '.') AS INT[])) <= 255
         THEN regexp_replace(ip_address, '[0-9]+$', '0') END AS ip_address
)
FROM transactions
