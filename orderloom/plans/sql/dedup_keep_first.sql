SELECT order_number, order_line_number, row_id, file_name
FROM ${record_outcomes}
WHERE reject_reason IS NULL
