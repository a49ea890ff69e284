WITH measures AS (
    SELECT customer_name,
           (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_number) AS total_orders,
           sum(ifnull(total_amount, 0))::DECIMAL(20,2) AS total_revenue,
           count(*) OVER () AS n
    FROM raw_sales
    WHERE customer_name <> 'Unknown Customer' AND order_date <= DATE '2024-06-30'
    GROUP BY customer_name
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // n)::INT AS revenue_score
FROM measures
