SELECT field_name, count(*) FILTER (state = 'corrupt') AS corrupt_count,
       count(*) FILTER (state = 'absent') AS absent_count, count(*) FILTER (state = 'null') AS null_count,
       count(*) FILTER (state = 'wrong_type') AS wrong_type_count, count(*) FILTER (state = 'valid') AS valid_count,
       valid_count = count(state) AS passed
FROM {payment_fields} LEFT JOIN {field_states} USING (field_name)
GROUP BY field_name
