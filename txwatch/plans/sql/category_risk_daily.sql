SELECT asked.merchant_category, transaction_date, count(label) AS verdict_count,
       count(*) FILTER (label = 1) AS fraud_count, avg(label) AS category_risk
FROM (SELECT DISTINCT merchant_category, transaction_date FROM {ranked_rows} WHERE copy_no = 1) asked
LEFT JOIN (
    SELECT merchant_category, CAST(labelled_at AT TIME ZONE 'UTC' AS DATE) AS given_on, label
    FROM fraud_labels JOIN {ranked_rows} USING (transaction_id) WHERE copy_no = 1 AND label IN (0, 1)
) known ON known.merchant_category = asked.merchant_category AND given_on < transaction_date
WHERE asked.merchant_category IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
