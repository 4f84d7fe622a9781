SELECT * EXCLUDE (feed, payload, received_at, body, numbers),
       CASE WHEN schema_version >= 2 THEN body ->> 'auth_method' END AS auth_method,
       CASE WHEN schema_version >= 3 THEN numbers[4] END AS fee
FROM {parsed_objects: message_objects = feed_objects}
