-- The amount above which each type of payment is suspect.
SELECT * FROM (
    VALUES ('PURCHASE', 100000), ('WITHDRAWAL', 50000), ('TRANSFER', 300000), ('PAYMENT', 80000), ('REFUND', 30000)
) limits(transaction_type, type_limit)
