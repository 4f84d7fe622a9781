SELECT * EXCLUDE (msg_partition, msg_offset, ingested_at) FROM {parsed_messages}
