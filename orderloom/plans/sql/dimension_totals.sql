-- One row per value of each of three dimensions.
WITH totals AS (
    SELECT dimension, label,
           count(*) AS line_count,
           count(total_amount) AS amount_count,
           count(DISTINCT order_number) AS total_orders,
           count(DISTINCT customer_name) AS unique_customers,
           count(DISTINCT product_code) AS unique_products,
           sum(quantity)::BIGINT AS total_units_sold,
           (sum(total_amount) * 100)::BIGINT AS cents
    FROM (
        SELECT *, unnest(['country', 'deal_size', 'product_line']) AS dimension,
                  unnest([country, deal_size, product_line]) AS label
        FROM raw_sales
    )
    GROUP BY dimension, label
)
SELECT *,
       (cents * 0.01)::DECIMAL(20,2) AS total_revenue,
       round(cents * 10 // nullif(amount_count, 0) * 0.001, 2)::DECIMAL(20,2) AS mean_amount,
       round(cents * 100000 // nullif(sum(cents) OVER whole, 0)::BIGINT * 0.001, 2)
           ::DECIMAL(20,2) AS revenue_percentage,
       round(line_count * 100000 // (sum(line_count) OVER whole)::BIGINT * 0.001, 2)
           ::DECIMAL(20,2) AS line_percentage
FROM totals
WINDOW whole AS (PARTITION BY dimension)
