SELECT transaction_id, account_id, event_time, velocity_count, previous_id, history_count, z_score,
       list_where(['HIGH_VELOCITY', 'GEO_IMPOSSIBLE', 'AMOUNT_ANOMALY'],
                  [high_velocity, geo_impossible, amount_anomaly]) AS fraud_flags
FROM {warm_payments}
JOIN {high_velocity: payments = warm_payments} USING (transaction_id, account_id, event_time)
JOIN {impossible_travel: payments = warm_payments} USING (transaction_id, account_id, event_time)
JOIN {amount_anomaly: payments = warm_payments} USING (transaction_id, account_id, event_time)
WHERE is_streamed
