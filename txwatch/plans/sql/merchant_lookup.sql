SELECT transaction_id, merchant_name, merchant_category, merchant_id, listed_name, listed_category
FROM transactions LEFT JOIN {listed_merchants} ON lower(trim(merchant_name, ' ')) = listed_as
