WITH lines AS (FROM raw_sales WHERE customer_name <> 'Unknown Customer'),
members AS (
    SELECT customer_name, date_trunc('month', min(order_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM lines
    GROUP BY customer_name
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_name) AS active_customers,
       round(active_customers * 100000 // cohort_size * 0.001, 2)
           ::DECIMAL(20,2) AS retention_percentage,
       sum(ifnull(total_amount, 0))::DECIMAL(20,2) AS revenue
FROM lines JOIN members USING (customer_name)
GROUP BY cohort_month, months_since, cohort_size
