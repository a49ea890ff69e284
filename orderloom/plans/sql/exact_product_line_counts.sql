SELECT product_line, count(*) AS total_lines, sum(total_amount) AS total_revenue,
       count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_name) AS customers,
       count(DISTINCT product_code) AS products
FROM raw_sales
GROUP BY product_line
