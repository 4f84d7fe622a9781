SELECT cleansed.* EXCLUDE (as_sent), place_id, geo_city, geo_country, merchant_id, listed_category
FROM (
    SELECT * FROM {cleansed_rows}
    WHERE COLUMNS(['transaction_id', 'account_id', 'amount', 'event_time']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at, as_sent) = 1
) cleansed
LEFT JOIN {nearest_places} USING (latitude, longitude)
LEFT JOIN {listed_merchants} ON lower(merchant_name) = listed_as
