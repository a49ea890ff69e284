WITH raw_sales AS (
    FROM ${valid_staged_rows}
    QUALIFY stage_id = min(stage_id) OVER (PARTITION BY order_number, order_line_number)
)
FROM ${customer_totals}
WHERE total_revenue IS NOT NULL
ORDER BY total_revenue DESC, customer_name NULLS LAST, country NULLS LAST
LIMIT 10
