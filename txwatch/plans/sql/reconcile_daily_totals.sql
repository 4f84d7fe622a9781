SELECT business_date, currency, count(*) FILTER (booked) AS ledger_count, count(*) FILTER (NOT booked) AS lake_count,
       coalesce(sum(cents) FILTER (booked), 0)::DECIMAL(28, 2) AS ledger_amount,
       coalesce(sum(cents) FILTER (NOT booked), 0)::DECIMAL(28, 2) AS lake_amount,
       ledger_count = lake_count AS counts_match, ledger_amount = lake_amount AS amounts_match
FROM (
    SELECT transaction_date AS business_date, currency, cents, false AS booked FROM {payments}
    UNION ALL SELECT CAST(booked_at AT TIME ZONE 'UTC' AS DATE), currency, amount, true FROM ledger_entries
)
GROUP BY business_date, currency
