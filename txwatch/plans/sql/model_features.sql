SELECT transaction_id, event_time, velocity_count, distance_km, z_score, category_risk, hour_of_day, new_device, label
FROM {payment_features}
