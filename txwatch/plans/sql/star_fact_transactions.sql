SELECT transaction_id, transaction_date, account_id, merchant_id, risk_score, amount, currency, is_listed, segment,
       listed_category, risk_level
FROM {payments}
LEFT JOIN {star_dim_account} USING (account_id)
LEFT JOIN {listed_merchants} ON lower(trim(merchant_name, ' ')) = listed_as
