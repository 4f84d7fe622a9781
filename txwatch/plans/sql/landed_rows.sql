-- The landed rows. Numbers pass through text, because DuckDB would otherwise settle range tests by
-- the files' least and greatest values, which leave NaN out.
SELECT * REPLACE (
    amount::VARCHAR::DOUBLE AS amount, latitude::VARCHAR::DOUBLE AS latitude, longitude::VARCHAR::DOUBLE AS longitude
)
FROM transactions
