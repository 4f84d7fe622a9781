SELECT field_name, count(transaction_id) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (
           if(field_name IN ('amount', 'latitude', 'longitude'), value = 'NaN', trim(value, ' ') = '')
       ) AS blank_count,
       null_count / nullif(row_count, 0) AS null_rate, coalesce(null_rate < 0.001, false) AS passed
FROM {payment_fields} LEFT JOIN {field_values} USING (field_name)
GROUP BY field_name
