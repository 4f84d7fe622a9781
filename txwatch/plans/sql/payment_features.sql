-- Every payment with its features, the history rules' flags, its label and the starter model's log odds.
SELECT *, hour(event_time AT TIME ZONE 'UTC')::INT AS hour_of_day,
       coalesce(
           row_number() OVER (PARTITION BY account_id, device_id ORDER BY event_time, transaction_id) = 1
           AND account_id IS NOT NULL AND event_time IS NOT NULL AND trim(device_id, ' ') <> '', false
       ) AS new_device,
       -5 + 0.6 * least(velocity_count, 10) + 0.001 * least(coalesce(distance_km, 0), 2000)
           + 0.3 * least(greatest(coalesce(z_score, 0), 0), 10) + 2 * coalesce(category_risk, 0)
           + if(hour_of_day < 6, 2.5, 0) + if(new_device, 1.5, 0) AS log_odds,
       1 / (1 + exp(-log_odds)) AS fraud_score
FROM {payments} paid
JOIN (SELECT (transaction_id, account_id, event_time) AS payment, velocity_count, high_velocity FROM {high_velocity})
    ON payment IS NOT DISTINCT FROM (paid.transaction_id, paid.account_id, paid.event_time)
JOIN (SELECT (transaction_id, account_id, event_time) AS payment, distance_km, geo_impossible FROM {impossible_travel})
    USING (payment)
JOIN (SELECT (transaction_id, account_id, event_time) AS payment, z_score, amount_anomaly FROM {amount_anomaly})
    USING (payment)
LEFT JOIN {category_risk_daily} USING (merchant_category, transaction_date)
LEFT JOIN {latest_labels} USING (transaction_id)
