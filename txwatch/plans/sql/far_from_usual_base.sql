SELECT transaction_id, account_id, place_id AS base_place_id, city AS base_city,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(paid.latitude - base.latitude) / 2) ^ 2 + cos(radians(paid.latitude))
           * cos(radians(base.latitude)) * sin(radians(paid.longitude - base.longitude) / 2) ^ 2
       ))) AS distance_km
FROM (SELECT * FROM {payments} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) paid
JOIN (
    SELECT account_id, place_id FROM {payments} JOIN {nearest_places} USING (latitude, longitude)
    GROUP BY account_id, place_id
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, place_id) = 1
) USING (account_id)
JOIN places base USING (place_id)
WHERE distance_km > 500
