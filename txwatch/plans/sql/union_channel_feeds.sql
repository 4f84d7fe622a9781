SELECT * EXCLUDE (schema_version, payload, received_at, body, numbers) REPLACE (coalesce(channel, feed) AS channel)
FROM {parsed_objects: message_objects = feed_objects}
