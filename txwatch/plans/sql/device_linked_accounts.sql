WITH RECURSIVE reached(account_id, origin) AS (
    SELECT account_id, account_id FROM {linked_pairs}
    UNION
    SELECT neighbour, origin FROM reached JOIN {linked_pairs} USING (account_id) WHERE origin < neighbour
)
SELECT account_id, ring_id, count(*) OVER ring AS ring_size, count(*) FILTER (suspect) OVER ring AS suspect_accounts
FROM (SELECT account_id, min(origin) AS ring_id FROM reached GROUP BY account_id)
JOIN (SELECT account_id, bool_or(is_fraud_suspect) AS suspect FROM {scored_rows} GROUP BY account_id) USING (account_id)
WINDOW ring AS (PARTITION BY ring_id)
