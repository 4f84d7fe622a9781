SELECT transaction_type, limit_pct, amount_limit, count(*) FILTER (amount > amount_limit) AS fired_count,
       count(*) FILTER (amount > amount_limit AND label = 1) AS true_positives,
       count(*) FILTER (amount > amount_limit AND label = 0) AS false_positives,
       count(*) FILTER ((amount > amount_limit) IS NOT TRUE AND label = 1) AS false_negatives
FROM (
    SELECT *, type_limit::BIGINT * limit_pct // 100 AS amount_limit
    FROM (SELECT *, unnest([50, 75, 100, 150, 200]) AS limit_pct FROM {type_limits})
)
LEFT JOIN {payments} USING (transaction_type)
LEFT JOIN {latest_labels} USING (transaction_id)
GROUP BY ALL
