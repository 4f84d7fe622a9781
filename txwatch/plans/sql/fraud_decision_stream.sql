SELECT transaction_id, account_id, event_time, fraud_score, fraud_flags, is_fraud, review_required
FROM {dated_decisions: payments = streamed_payments}
