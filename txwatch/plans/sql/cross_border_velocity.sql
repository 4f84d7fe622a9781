SELECT transaction_id, account_id, event_time, txn_count, len(visited)::INT AS country_count,
       array_to_string(visited, ',') AS countries
FROM (
    SELECT *, count(*) OVER span AS txn_count, list_sort(list_distinct(list(country) OVER span)) AS visited
    FROM (SELECT *, upper(trim(location_country, E' \t\r\n')) AS country FROM {payments})
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL AND country <> ''
    WINDOW span AS (
        PARTITION BY account_id ORDER BY epoch_us(event_time) RANGE BETWEEN 7199999999 PRECEDING AND CURRENT ROW
    )
)
WHERE len(visited) >= 2
