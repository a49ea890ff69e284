SELECT status, count(*) AS total_lines, sum(total_amount)::DECIMAL(20,2) AS total_revenue,
       round((total_revenue * 10000000)::BIGINT
             // nullif(sum(total_revenue) OVER () * 100, 0)::BIGINT * 0.001, 2)
           ::DECIMAL(20,2) AS revenue_percentage
FROM raw_sales
GROUP BY status
