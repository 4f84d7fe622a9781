SELECT * EXCLUDE (event_time) FROM {dated_decisions}
