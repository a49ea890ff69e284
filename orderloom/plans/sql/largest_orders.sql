SELECT order_number, count(*) AS total_lines, sum(total_amount)::DECIMAL(20,2) AS total_revenue
FROM raw_sales
GROUP BY order_number
HAVING total_revenue IS NOT NULL
ORDER BY total_revenue DESC, order_number
LIMIT 10
