SELECT row_id, orderdate, order_date
FROM extract_rows JOIN ${parse_mixed_dates} USING (row_id)
WHERE order_date IS NOT NULL
