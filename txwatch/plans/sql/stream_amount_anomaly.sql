SELECT * FROM {amount_anomaly: payments = streamed_payments}
