WITH sold AS (
    SELECT product_line, order_date AS sales_date, sum(total_amount) AS revenue
    FROM raw_sales
    WHERE product_line IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT product_line,
           unnest(generate_series(min(sales_date) - 56, DATE '2024-06-30', INTERVAL 1 DAY))
               ::DATE AS sales_date
    FROM sold
    GROUP BY product_line
),
days AS (
    SELECT product_line, sales_date, ifnull(revenue, 0)::DECIMAL(20,2) AS revenue,
           list(ifnull(revenue, 0)::DOUBLE) OVER (
               PARTITION BY product_line, dayofweek(sales_date) ORDER BY sales_date
               ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN sold USING (product_line, sales_date)
)
SELECT product_line, sales_date, revenue,
       list_avg(baseline) AS baseline_mean,
       list_stddev_samp(baseline) AS baseline_sd,
       (revenue - baseline_mean) / baseline_sd AS z_score
FROM days
WHERE len(list_filter(baseline, lambda week: week <> 0)) >= 4 AND list_unique(baseline) > 1
  AND abs(z_score) > 3
