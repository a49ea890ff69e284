SELECT order_number, order_line_number,
       count(*) AS rows_delivered,
       count(DISTINCT file_name) AS files,
       count(fault) AS rows_invalid,
       CASE WHEN id IS NOT NULL THEN 'already_stored'
            WHEN rows_invalid < rows_delivered THEN 'inserted'
            ELSE 'lost' END AS outcome,
       min(row_id) FILTER (fault IS NULL AND id IS NULL) AS source_row_id,
       arg_min(file_name, row_id) FILTER (fault IS NULL AND id IS NULL) AS source_file,
       id AS stored_id
FROM ${judged_records} LEFT JOIN raw_sales USING (order_number, order_line_number)
WHERE order_number IS NOT NULL AND order_line_number IS NOT NULL
GROUP BY order_number, order_line_number, id
