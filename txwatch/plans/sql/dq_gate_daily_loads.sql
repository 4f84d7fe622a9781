SELECT load_date, count(*) AS row_count,
       (row_count - least(count(account_id), count(amount), count(currency), count(timestamp))) / row_count
           AS worst_null_rate,
       row_count - count(DISTINCT transaction_id) AS repeated_rows,
       count(*) FILTER ('bad_amount' IN failures) AS bad_amounts,
       count(*) FILTER ('bad_currency' IN failures) AS bad_currencies,
       worst_null_rate < 0.001 AND repeated_rows + bad_amounts + bad_currencies = 0 AS passed,
       if(passed, row_count, 0) AS rows_written
FROM {checked_rows} GROUP BY load_date
