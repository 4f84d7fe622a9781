SELECT account_id, count(*) AS row_count, count(DISTINCT transaction_id) AS txn_count,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       (SELECT min(listed.account_id) FROM accounts listed
        WHERE upper(trim(listed.account_id, ' ')) = upper(trim(transactions.account_id, ' '))) AS likely_account
FROM transactions ANTI JOIN accounts USING (account_id)
GROUP BY transactions.account_id
