SELECT * FROM {fraud_hourly: payments = on_time_rows}
