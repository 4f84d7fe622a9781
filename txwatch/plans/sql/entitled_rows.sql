SELECT reader, transaction_id, account_id, amount, currency, location_country
FROM transactions
JOIN (SELECT reader, list(country) AS countries FROM reader_grants WHERE reader IS NOT NULL GROUP BY reader)
    ON list_has_any(countries, ['*', location_country])
