SELECT * FROM {high_velocity: payments = streamed_payments}
