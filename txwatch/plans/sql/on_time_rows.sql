-- The rows that arrived at most ten minutes after they happened.
SELECT * FROM {ranked_rows} WHERE delay BETWEEN 0 AND 600000000
