SELECT * FROM {score_transactions} WHERE is_fraud_suspect
