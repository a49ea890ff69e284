WITH lines AS (
    SELECT *,
           sum(ifnull(total_amount, 0)) OVER (PARTITION BY customer_name, product_line) AS in_line,
           nullif(order_date
                  - lag(order_date) OVER (PARTITION BY customer_name ORDER BY order_date),
                  0)::INT AS gap
    FROM raw_sales
    WHERE customer_name <> 'Unknown Customer'
)
SELECT customer_name,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       count(DISTINCT order_number) AS total_orders,
       sum(ifnull(total_amount, 0))::DECIMAL(20,2) AS total_revenue,
       last(country ORDER BY order_date, id) AS latest_country,
       first(product_line ORDER BY in_line DESC, product_line) FILTER (product_line IS NOT NULL)
           AS top_product_line,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap_days,
       max(gap) AS longest_gap_days
FROM lines
GROUP BY customer_name
