SELECT transaction_id, account_id, amount, currency, status,
       min(ingested_at) OVER (PARTITION BY transaction_id) AS first_seen, ingested_at AS last_seen
FROM {ranked_rows}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, copy_no) = 1
