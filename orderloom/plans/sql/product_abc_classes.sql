WITH products AS (
    SELECT product_code, sum(ifnull(total_amount, 0))::DECIMAL(20,2) AS total_revenue
    FROM raw_sales
    GROUP BY product_code
),
running AS (
    SELECT *, sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_code) AS so_far,
              sum(total_revenue) OVER () AS everything
    FROM products
)
SELECT product_code, total_revenue,
       round((so_far * 10000000)::HUGEINT // nullif((everything * 100)::HUGEINT, 0) * 0.001, 2)
           ::DECIMAL(20,2) AS cumulative_percentage,
       CASE WHEN so_far - total_revenue < 0.80 * everything THEN 'A'
            WHEN so_far - total_revenue < 0.95 * everything THEN 'B'
            ELSE 'C' END AS abc_class
FROM running
