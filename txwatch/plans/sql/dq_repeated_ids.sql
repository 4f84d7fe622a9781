SELECT transaction_id, copies, versions, differing_fields, first_seen, last_seen
FROM (
    SELECT transaction_id, count(*) AS copies, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
    FROM transactions GROUP BY ALL HAVING count(*) > 1
)
JOIN (
    SELECT transaction_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM transactions) GROUP BY ALL
) USING (transaction_id)
LEFT JOIN (
    SELECT transaction_id, string_agg(field_name, ',' ORDER BY field_no) AS differing_fields
    FROM (
        SELECT transaction_id, field_name, field_no
        FROM (SELECT DISTINCT * FROM {field_values}) GROUP BY ALL HAVING count(*) > 1
    )
    GROUP BY ALL
) USING (transaction_id)
