-- The merchant that each name finds.
SELECT lower(trim(merchant_name, ' ')) AS listed_as, merchant_id, merchant_name AS listed_name,
       merchant_category AS listed_category
FROM merchants WHERE listed_as <> ''
QUALIFY merchant_id = min(merchant_id) OVER (PARTITION BY listed_as)
