-- Each payment's latest verdict of fraud or honest.
SELECT transaction_id, last(label ORDER BY labelled_at, label_id) AS label
FROM fraud_labels WHERE label IN (0, 1) GROUP BY transaction_id
