SELECT grouping(sales_month, product_line, country, status)::INT AS rolled_up,
       sales_month, product_line, country, status,
       count(*) AS total_lines,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_name) AS unique_customers,
       sum(quantity)::BIGINT AS total_units,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS sales_month FROM raw_sales)
GROUP BY CUBE (sales_month, product_line, country, status)
HAVING count(*) > 0
