SELECT load_date, count(*) AS row_count, count(*) FILTER (failures = []) AS passed_count,
       passed_count / row_count AS pass_rate, passed_count * 100 < row_count * 99 AS alert, top_reason
FROM {checked_rows} LEFT JOIN (
    SELECT load_date, top_reason FROM (SELECT load_date, unnest(failures) AS top_reason FROM {checked_rows})
    GROUP BY load_date, top_reason
    QUALIFY row_number() OVER (PARTITION BY load_date ORDER BY count(*) DESC, top_reason) = 1
) USING (load_date)
GROUP BY load_date, top_reason
