SELECT country, order_date + age::INT AS order_date,
       (sum(total_amount) FILTER (age = 0))::DECIMAL(20,2) AS day_revenue,
       sum(total_amount)::DECIMAL(20,2) AS revenue_30d,
       count(DISTINCT order_number) AS orders_30d,
       count(DISTINCT customer_name) AS customers_30d
FROM (SELECT *, unnest(range(30)) AS age FROM raw_sales)
GROUP BY 1, 2
HAVING min(age) = 0
