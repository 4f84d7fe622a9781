-- All but the names of the files.
SELECT transaction_id, transaction_date, account_id, risk_score,
       list_sum(list_transform(
           range(16), lambda i: (((date_code >> i) & 1) << (2 * i + 1)) + (((account_code >> i) & 1) << (2 * i))
       ))::BIGINT AS z_value
FROM (
    SELECT *, (date_rank - 1) * 65536 // max(date_rank) OVER () AS date_code,
           (account_rank - 1) * 65536 // max(account_rank) OVER () AS account_code
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY transaction_date NULLS FIRST) AS date_rank,
               dense_rank() OVER (ORDER BY account_id NULLS FIRST) AS account_rank
        FROM {payments}
    )
)
