SELECT transaction_id, account_id, event_time, previous.id AS previous_id,
       2 * 6371 * asin(sqrt(
           sin(radians(latitude - previous.north) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(previous.north)) * sin(radians(longitude - previous.east) / 2) ^ 2
       )) AS distance_km,
       (epoch_us(event_time) - epoch_us(previous.moment)) / 1e6 AS gap_seconds,
       coalesce(distance_km > 500 AND gap_seconds < 7200, false) AS geo_impossible
FROM {payments} LEFT JOIN (
    SELECT transaction_id, account_id, event_time,
           lag(struct_pack(id := transaction_id, moment := event_time, north := latitude, east := longitude))
               OVER (PARTITION BY account_id ORDER BY event_time, transaction_id) AS previous
    FROM {payments}
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
) USING (transaction_id, account_id, event_time)
