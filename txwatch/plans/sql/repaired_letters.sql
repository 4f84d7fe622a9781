-- The dead letters that repair makes whole, with the fields that the rules read.
SELECT msg_partition, msg_offset, broker_time AS ingested_at, found[1] AS transaction_id, found[2] AS account_id,
       CASE WHEN regexp_full_match(found[3], '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity')
            THEN found[3]::DOUBLE END AS amount,
       found[4] AS timestamp, found[5] AS transaction_type, found[6] AS channel, found[7] AS location_country
FROM (
    SELECT *, list_transform(
        ['transaction_id', 'account_id', 'amount', 'timestamp', 'transaction_type', 'channel', 'location_country'],
        lambda name: json_extract_string(body, if(
            name IN json_keys(body), name, list_filter(json_keys(body), lambda sent: lower(sent) = name)[1]
        ))
    ) AS found
    FROM (
        SELECT *, regexp_replace(try(decode(msg_value)), '(?s)^\s*\[(.*)\]\s*$', '\1') AS bare,
               CASE WHEN try(json_type(bare)) = 'OBJECT' THEN bare END AS body
        FROM raw_messages SEMI JOIN {stream_dead_letters} USING (msg_partition, msg_offset)
    )
)
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
