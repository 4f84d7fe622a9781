-- Every landed row with the row checks that it fails. Of ISO 4217, only the codes in common use are listed.
SELECT *, list_filter([
    if(trim(transaction_id, ' ') = '', 'blank_id', NULL),
    if(event_time IS NULL, 'bad_time', NULL),
    if(account_id IN (SELECT account_id FROM accounts), NULL, 'unknown_account'),
    if(amount > 0 AND amount < 1e12, NULL, 'bad_amount'),
    if(currency IN ('AED', 'CAD', 'CHF', 'CNY', 'EUR', 'GBP', 'GHS', 'JPY', 'KES', 'NGN', 'USD', 'ZAR'), NULL,
       'bad_currency')
], lambda reason: reason IS NOT NULL) AS failures
FROM {ranked_rows}
