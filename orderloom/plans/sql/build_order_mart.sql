SELECT order_number,
       min(order_date) AS order_date,
       arg_min(customer_name, order_line_number) FILTER (customer_name <> 'Unknown Customer')
           AS customer_name,
       arg_min(country, order_line_number) FILTER (country <> 'Unknown') AS country,
       if(count(DISTINCT nullif(status, 'Unknown')) > 1, 'Mixed', max(nullif(status, 'Unknown')))
           AS status,
       count(*) AS line_count,
       count(DISTINCT product_code) AS distinct_products,
       sum(quantity)::BIGINT AS total_units,
       sum(total_amount)::DECIMAL(20,2) AS order_revenue
FROM raw_sales
GROUP BY order_number
