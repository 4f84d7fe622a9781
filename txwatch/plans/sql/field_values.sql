-- Every field of every landed row, as text.
SELECT transaction_id, field_name, field_no, to_json(landed) ->> field_name AS value
FROM transactions landed, {payment_fields}
