-- Stored history, and the payments that a stream started from it accepts.
SELECT *, false AS is_streamed FROM {payments} WHERE delay >= 0 AND account_id IS NOT NULL
UNION ALL BY NAME
SELECT *, true AS is_streamed
FROM {streamed_payments: landed_rows = parsed_messages} ANTI JOIN transactions USING (transaction_id)
