SELECT * EXCLUDE (is_deleted) FROM {cdc_upsert_stream} WHERE NOT is_deleted
