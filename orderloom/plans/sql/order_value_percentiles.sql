WITH order_values AS (
    SELECT country, sum(total_amount)::DECIMAL(20,2) AS amount
    FROM raw_sales
    GROUP BY country, order_number
    HAVING amount IS NOT NULL
)
SELECT country, n AS total_orders,
       sorted[(n * 25 + 99) // 100] AS p25, sorted[(n * 50 + 99) // 100] AS p50,
       sorted[(n * 75 + 99) // 100] AS p75, sorted[(n * 90 + 99) // 100] AS p90,
       sorted[(n * 99 + 99) // 100] AS p99, sorted[n] AS max_value
FROM (
    SELECT country, count(*) AS n, list(amount ORDER BY amount) AS sorted
    FROM order_values
    GROUP BY country
)
