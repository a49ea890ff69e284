SELECT * EXCLUDE (id, created_at), false AS is_new FROM raw_sales
UNION ALL
SELECT * EXCLUDE (stage_id, batch_id, staged_at), true
FROM ${valid_staged_rows} ANTI JOIN raw_sales USING (order_number, order_line_number)
QUALIFY stage_id = min(stage_id) OVER (PARTITION BY order_number, order_line_number)
