SELECT * EXCLUDE (as_sent) FROM {cleansed_rows}
