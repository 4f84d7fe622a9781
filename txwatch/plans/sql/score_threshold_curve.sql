SELECT threshold_pct, count(*) FILTER (flagged) AS flagged_count,
       count(*) FILTER (flagged AND label = 1) AS true_positives,
       count(*) FILTER (flagged AND label = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND label = 1) AS false_negatives,
       count(*) FILTER (NOT flagged AND label = 0) AS true_negatives,
       avg(label) FILTER (flagged) AS precision_rate, avg(flagged::INT) FILTER (label = 1) AS recall_rate
FROM (
    SELECT range::INT AS threshold_pct, label, round(fraud_score, 9) > threshold_pct / 100 AS flagged
    FROM range(5, 100, 5) LEFT JOIN {payment_features} ON true
)
GROUP BY threshold_pct
