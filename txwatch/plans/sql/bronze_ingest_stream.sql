SELECT * FROM {parse_messages}
