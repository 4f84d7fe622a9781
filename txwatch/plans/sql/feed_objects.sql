-- Every line of the channel feeds with its payload as JSON, if that is one complete object.
SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS body FROM channel_feeds
