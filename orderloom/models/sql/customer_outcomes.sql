-- The facts that stand beside the predictions of churn and customer value.
SELECT customer_name,
       DATE '2023-12-31' - max(order_date) FILTER (year(order_date) = 2023) AS recency_days,
       NOT bool_or(is_ahead) AS churned,
       sum(if(year(order_date) = 2023, ifnull(total_amount, 0), 0)) AS last_year_revenue,
       sum(if(is_ahead, ifnull(total_amount, 0), 0)) AS actual_revenue
FROM (SELECT *, order_date BETWEEN '2024-01-01' AND '2024-06-30' AS is_ahead FROM raw_sales)
WHERE customer_name <> 'Unknown Customer'
GROUP BY customer_name
HAVING recency_days IS NOT NULL
