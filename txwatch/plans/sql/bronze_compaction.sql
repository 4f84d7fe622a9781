-- All but the numbers of files.
SELECT date_trunc('month', load_date)::DATE AS load_month, count(*) AS row_count,
       count(DISTINCT transaction_id) AS id_count
FROM {timed_rows} GROUP BY ALL
