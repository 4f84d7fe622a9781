SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(value_bytes, 0) = 0 THEN 'empty'
            WHEN bool_or(state = 'corrupt') THEN 'malformed'
            WHEN bool_or(state IN ('absent', 'null')) THEN 'missing_field'
            ELSE 'wrong_type' END AS reason,
       string_agg(field_name, ',' ORDER BY field_no) FILTER (state <> 'corrupt') AS bad_fields, value_bytes
FROM {field_states} WHERE state <> 'valid'
GROUP BY msg_partition, msg_offset, value_bytes
