SELECT * EXCLUDE (msg_partition, msg_offset) FROM {suspect_messages} suspect
WHERE NOT EXISTS (
    SELECT 1 FROM raw_messages backlog
    WHERE backlog.broker_time < TIMESTAMPTZ '2025-03-01 00:00:00+00'
      AND backlog.msg_partition = suspect.msg_partition AND backlog.msg_offset >= suspect.msg_offset
)
