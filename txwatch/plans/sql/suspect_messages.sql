SELECT * FROM {scored_messages} WHERE is_fraud_suspect
