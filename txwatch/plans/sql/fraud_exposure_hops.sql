WITH RECURSIVE reached(account_id, hops, source_account) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id FROM {payments} JOIN {latest_labels} USING (transaction_id)
    WHERE label = 1 AND transaction_date >= DATE '2025-02-01' AND trim(account_id, ' ') <> ''
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(source_account) FROM reached JOIN {linked_pairs} USING (account_id)
    WHERE neighbour NOT IN (SELECT account_id FROM recurring.reached) GROUP BY neighbour
)
SELECT * FROM reached
