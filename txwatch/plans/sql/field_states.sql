-- What each message has in the place of each required field.
SELECT msg_partition, msg_offset, octet_length(msg_value)::INT AS value_bytes, field_name, field_no,
       CASE WHEN body IS NULL THEN 'corrupt'
            WHEN json_type(body, field_name) IS NULL THEN 'absent'
            WHEN json_type(body, field_name) = 'NULL' THEN 'null'
            WHEN field_name IN ('amount', 'latitude', 'longitude')
            THEN if(json_type(body, field_name) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), 'valid', 'wrong_type')
            ELSE if(json_type(body, field_name) = 'VARCHAR', 'valid', 'wrong_type') END AS state
FROM {message_objects}, {payment_fields}
