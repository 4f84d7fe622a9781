SELECT ['velocity_flag', 'high_amount_flag', 'card_testing_flag', 'geo_flag',
        'HIGH_VELOCITY', 'GEO_IMPOSSIBLE', 'AMOUNT_ANOMALY'][rule_no] AS rule_name,
       count(*) FILTER (fired) AS fired_count, count(*) FILTER (fired AND label = 1) AS true_positives,
       count(*) FILTER (fired AND label = 0) AS false_positives,
       count(*) FILTER (NOT fired AND label = 1) AS false_negatives,
       count(*) FILTER (fired AND label = 1 AND list_sum(flags::INT[]) = 1) AS sole_catches,
       avg(label) FILTER (fired) AS precision_rate, avg(fired::INT) FILTER (label = 1) AS recall_rate
FROM (
    SELECT range AS rule_no, label,
           [velocity_flag, high_amount_flag, card_testing_flag, geo_flag,
            high_velocity, geo_impossible, amount_anomaly] AS flags,
           flags[rule_no] AS fired
    FROM range(1, 8) LEFT JOIN {payment_features} ON true
)
GROUP BY rule_no
