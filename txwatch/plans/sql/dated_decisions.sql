SELECT transaction_id, account_id, event_time, fraud_score > 0.7 AS is_fraud, fraud_score,
       list_where(['HIGH_VELOCITY', 'GEO_IMPOSSIBLE', 'AMOUNT_ANOMALY'],
                  [high_velocity, geo_impossible, amount_anomaly]) AS fraud_flags,
       fraud_score BETWEEN 0.4 AND 0.7 AS review_required
FROM {payment_features}
