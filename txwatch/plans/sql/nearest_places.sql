-- For each position in the landed rows, the nearest place within 50 km. A degree of latitude is over 100 km.
SELECT spot.latitude, spot.longitude, place_id, city AS geo_city, country AS geo_country,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(spot.latitude - place.latitude) / 2) ^ 2 + cos(radians(spot.latitude))
           * cos(radians(place.latitude)) * sin(radians(spot.longitude - place.longitude) / 2) ^ 2
       ))) AS distance_km
FROM (SELECT DISTINCT latitude, longitude FROM {landed_rows} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) spot
JOIN (SELECT * FROM places WHERE abs(latitude) <= 90 AND abs(longitude) <= 180) place
    ON place.latitude BETWEEN spot.latitude - 0.5 AND spot.latitude + 0.5
WHERE distance_km <= 50
QUALIFY row_number() OVER (PARTITION BY spot.latitude, spot.longitude ORDER BY round(distance_km, 9), place_id) = 1
