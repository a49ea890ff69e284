WITH products AS (
    SELECT country, year(order_date)::INT AS sales_year, product_code,
           count(DISTINCT order_number) AS times_ordered, (sum(total_amount) * 100)::BIGINT AS cents
    FROM raw_sales
    GROUP BY ALL
    HAVING cents IS NOT NULL
)
SELECT country, sales_year,
       (row_number() OVER (market ORDER BY cents DESC, product_code))::INT AS row_position,
       product_code, times_ordered,
       (cents * 0.01)::DECIMAL(20,2) AS total_revenue,
       round(cents * 100000 // nullif(sum(cents) OVER market, 0)::BIGINT * 0.001, 2)
           ::DECIMAL(20,2) AS revenue_percentage
FROM products
WINDOW market AS (PARTITION BY country, sales_year)
QUALIFY row_position <= 10
