SELECT product_code, product_line,
       count(DISTINCT order_number) AS times_ordered,
       sum(quantity)::BIGINT AS total_units_sold,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue,
       round((sum(unit_price) * 1000)::BIGINT // nullif(count(unit_price), 0) * 0.001, 2)
           ::DECIMAL(20,2) AS avg_unit_price,
       round((total_revenue * 1000)::BIGINT // nullif(total_units_sold, 0) * 0.001, 2)
           ::DECIMAL(20,2) AS effective_price_per_unit
FROM raw_sales
GROUP BY product_code, product_line
ORDER BY total_revenue DESC NULLS FIRST, product_code NULLS LAST, product_line NULLS LAST
LIMIT 10
