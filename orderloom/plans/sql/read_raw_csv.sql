SELECT * EXCLUDE (row_id) FROM ${csv_records}
