SELECT msg_partition, msg_offset, transaction_id, account_id, place_id, geo_city, geo_country, merchant_id,
       listed_category
FROM {parsed_messages}
LEFT JOIN {nearest_places: landed_rows = parsed_messages} USING (latitude, longitude)
LEFT JOIN {listed_merchants} ON lower(trim(merchant_name, ' ')) = listed_as
