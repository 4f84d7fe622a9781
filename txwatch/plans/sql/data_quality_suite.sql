WITH firsts AS (SELECT * FROM {checked_rows} WHERE copy_no = 1),
unbalanced AS (
    SELECT currency FROM (SELECT currency, cents FROM firsts UNION ALL SELECT currency, -amount FROM ledger_entries)
    GROUP BY currency HAVING sum(cents) <> 0
)
SELECT *, coalesce(CASE check_name WHEN 'null_rate' THEN observed < 0.001
                                   WHEN 'fraud_rate' THEN observed BETWEEN 0.01 AND 0.10
                                   ELSE observed = 0 END, false) AS passed
FROM (VALUES
    ('bronze_to_silver', 'schema', (SELECT count(*)::DOUBLE FROM {stream_dead_letters})),
    ('bronze_to_silver', 'null_rate', (SELECT max(null_rate) FROM {dq_null_rate})),
    ('bronze_to_silver', 'unique_id', (SELECT count(*) - count(DISTINCT transaction_id) FROM transactions)),
    ('silver_to_gold', 'unknown_account', (SELECT count(*) FROM firsts WHERE 'unknown_account' IN failures)),
    ('silver_to_gold', 'bad_amount', (SELECT count(*) FROM firsts WHERE 'bad_amount' IN failures)),
    ('silver_to_gold', 'bad_currency', (SELECT count(*) FROM firsts WHERE 'bad_currency' IN failures)),
    ('gold_to_warehouse', 'row_count', (SELECT count(*) FROM firsts) - (SELECT count(*) FROM ledger_entries)),
    ('gold_to_warehouse', 'amount_sum', (SELECT count(*) FROM unbalanced)),
    ('gold_to_warehouse', 'fraud_rate', (SELECT avg(is_fraud_suspect::INT) FROM firsts))
) checks(stage, check_name, observed)
