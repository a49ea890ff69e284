SELECT s.order_number, s.order_line_number,
       count(*) AS staged_rows,
       count(DISTINCT batch_id) AS batches,
       min(stage_id) AS first_stage_id,
       count(DISTINCT (s.order_date, s.status, s.product_code, s.product_line, s.customer_name,
                       s.country, s.quantity, s.unit_price, s.total_amount, s.deal_size))
           AS distinct_versions,
       id AS stored_id
FROM staged_sales AS s LEFT JOIN raw_sales USING (order_number, order_line_number)
WHERE s.order_number IS NOT NULL AND s.order_line_number IS NOT NULL
GROUP BY s.order_number, s.order_line_number, id
HAVING staged_rows > 1 OR id IS NOT NULL
