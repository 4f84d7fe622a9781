-- Every message with its value as JSON, if that is one complete object.
SELECT * REPLACE (CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS body)
FROM (SELECT *, try(decode(msg_value)) AS body FROM raw_messages)
