WITH months AS (
    SELECT country, product_line, date_trunc('month', order_date)::DATE AS sales_month,
           sum(total_amount)::DECIMAL(20,2) AS revenue
    FROM raw_sales
    GROUP BY ALL
),
compared AS (
    SELECT m.country, m.product_line, m.sales_month, m.revenue,
           last(o.revenue ORDER BY o.sales_month) FILTER (o.sales_month < m.sales_month)
               AS previous,
           max(o.revenue) FILTER (o.sales_month = m.sales_month - INTERVAL 1 YEAR) AS year_ago,
           sum(o.revenue) FILTER (year(o.sales_month) = year(m.sales_month)) AS this_year
    FROM months AS m
    JOIN months AS o ON o.country IS NOT DISTINCT FROM m.country
                    AND o.product_line IS NOT DISTINCT FROM m.product_line
                    AND o.sales_month <= m.sales_month
    GROUP BY ALL
)
SELECT country, product_line, sales_month, revenue,
       previous AS previous_revenue,
       round(((revenue - previous) * 10000000)::BIGINT
             // nullif(previous * 100, 0)::BIGINT * 0.001, 2)::DECIMAL(20,2) AS growth_percentage,
       year_ago AS year_ago_revenue,
       round(((revenue - year_ago) * 10000000)::BIGINT
             // nullif(year_ago * 100, 0)::BIGINT * 0.001, 2)
           ::DECIMAL(20,2) AS year_growth_percentage,
       this_year::DECIMAL(20,2) AS year_to_date_revenue
FROM compared
