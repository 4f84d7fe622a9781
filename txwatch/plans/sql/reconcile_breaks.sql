SELECT transaction_id,
       CASE WHEN copy_no IS NULL THEN 'missing_in_lake' WHEN entries IS NULL THEN 'missing_in_ledger'
            WHEN entries > 1 THEN 'booked_twice' WHEN ledger_currency IS DISTINCT FROM currency THEN 'currency'
            WHEN ledger_amount IS DISTINCT FROM cents THEN 'amount' END AS break_kind,
       coalesce(entries, 0) AS entry_count, ledger_amount, cents AS lake_amount, ledger_currency,
       currency AS lake_currency
FROM {payments} FULL JOIN (
    SELECT transaction_id, count(*) AS entries, arg_min(amount, entry_id) AS ledger_amount,
           arg_min(currency, entry_id) AS ledger_currency
    FROM ledger_entries WHERE transaction_id IS NOT NULL GROUP BY ALL
) USING (transaction_id)
WHERE break_kind IS NOT NULL
