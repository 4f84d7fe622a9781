SELECT * EXCLUDE (ingested_at, copies), 'history' AS origin FROM {deduplicate_transactions}
UNION ALL BY NAME
SELECT * EXCLUDE (ingested_at, msg_partition, msg_offset), 'message' AS origin
FROM {parsed_messages} ANTI JOIN transactions USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, msg_partition, msg_offset) = 1
