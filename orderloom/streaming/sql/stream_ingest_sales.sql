SELECT * EXCLUDE (row_id)
FROM ${clean_sales} ANTI JOIN raw_sales USING (order_number, order_line_number)
