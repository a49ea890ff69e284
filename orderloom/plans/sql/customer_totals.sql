SELECT customer_name, country,
       count(DISTINCT order_number) AS total_orders,
       sum(quantity)::BIGINT AS total_units_purchased,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue,
       round((total_revenue * 1000)::BIGINT // nullif(count(total_amount), 0) * 0.001, 2)
           ::DECIMAL(20,2) AS avg_order_line_value,
       round((total_revenue * 1000)::BIGINT // total_orders * 0.001, 2)
           ::DECIMAL(20,2) AS avg_order_value
FROM raw_sales
GROUP BY customer_name, country
