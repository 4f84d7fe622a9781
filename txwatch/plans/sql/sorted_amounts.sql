-- The amounts whose quantiles are estimated.
SELECT transaction_type, currency, list(amount ORDER BY amount) AS sorted
FROM {payments} WHERE amount > 0 AND amount < 1e12 GROUP BY ALL
