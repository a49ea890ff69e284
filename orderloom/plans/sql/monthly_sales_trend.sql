-- DuckDB divides decimals as doubles. Here and elsewhere, quotients are instead truncated to
-- three places in integers and then rounded, which is exact.
SELECT date_trunc('month', order_date)::DATE AS sales_month,
       count(DISTINCT order_number) AS total_orders,
       sum(quantity)::BIGINT AS total_units_sold,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue,
       round((total_revenue * 1000)::BIGINT // nullif(count(total_amount), 0) * 0.001, 2)
           ::DECIMAL(20,2) AS avg_order_line_value,
       count(*) AS total_order_lines
FROM raw_sales
GROUP BY sales_month
ORDER BY sales_month
