SELECT transaction_id, latitude, longitude, place_id, geo_city, geo_country, distance_km
FROM transactions LEFT JOIN {nearest_places} USING (latitude, longitude)
