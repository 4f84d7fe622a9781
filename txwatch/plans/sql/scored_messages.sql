SELECT * FROM {score_transactions: landed_rows = parsed_messages}
