-- The first copy of each payment.
SELECT * FROM {ranked_rows} WHERE copy_no = 1
