-- The arrival delays whose percentiles are estimated.
SELECT date_trunc('month', load_date)::DATE AS month_start, channel, list(delay / 1e6 ORDER BY delay) AS sorted
FROM {timed_rows} WHERE delay >= 0 GROUP BY ALL
