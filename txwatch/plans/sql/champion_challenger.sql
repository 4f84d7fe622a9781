SELECT if(challenged, 'challenger', 'champion') AS arm, count(*) AS txn_count,
       count(*) FILTER (flagged) AS flagged_count, count(label) AS labelled_count,
       count(*) FILTER (flagged AND label = 1) AS true_positives,
       count(*) FILTER (flagged AND label = 0) AS false_positives,
       count(*) FILTER (NOT flagged AND label = 1) AS false_negatives,
       avg(label) FILTER (flagged) AS precision_rate, avg(flagged::INT) FILTER (label = 1) AS recall_rate
FROM (
    SELECT label, coalesce(('0x' || left(sha256(account_id), 2))::INT < 51, false) AS challenged,
           1 / (1 + exp(-(log_odds + challenged::INT))) > 0.7 AS flagged
    FROM {payment_features}
)
GROUP BY challenged
