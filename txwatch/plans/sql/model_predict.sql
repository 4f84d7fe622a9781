SELECT transaction_id, fraud_score FROM {payment_features}
