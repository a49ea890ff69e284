SELECT date_trunc('month', order_date)::DATE AS sales_month,
       count(*) AS row_count,
       min(order_date) AS first_date, max(order_date) AS last_date,
       min(id) AS min_id, max(id) AS max_id,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue
FROM raw_sales
GROUP BY sales_month
