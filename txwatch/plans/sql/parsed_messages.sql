-- The parsed messages in the shape of landed rows.
SELECT * EXCLUDE (topic, msg_key, msg_value, broker_time, body, numbers), broker_time AS ingested_at
FROM {parsed_objects}
