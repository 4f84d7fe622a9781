SELECT * FROM {streamed_payments: landed_rows = spared_rows}
