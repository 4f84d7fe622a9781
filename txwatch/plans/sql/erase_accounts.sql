SELECT table_name, account_id, count(*) AS rows_kept
FROM (
    SELECT 'transactions' AS table_name, account_id FROM transactions
    UNION ALL SELECT 'accounts', account_id FROM accounts
    UNION ALL SELECT 'account_changes', account_id FROM account_changes
)
ANTI JOIN {erased_accounts} ON upper(trim(account_id, ' ')) = erased
GROUP BY ALL
