SELECT * FROM {impossible_travel: payments = streamed_payments}
