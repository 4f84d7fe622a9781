SELECT transaction_date, txn_count, sorted[(txn_count + 1) // 2] AS p50_seconds,
       sorted[(99 * txn_count + 99) // 100] AS p99_seconds, sorted[-1] AS max_seconds, p99_seconds > 5 AS alert
FROM (
    SELECT transaction_date, count(*) AS txn_count, list(delay / 1e6 ORDER BY delay) AS sorted
    FROM {payments} WHERE delay >= 0 GROUP BY ALL
)
