-- The facts that stand beside the sales forecast.
WITH series AS (
    SELECT DISTINCT country, product_line, make_date(2024, unnest(range(1, 7)), 1) AS sales_month
    FROM raw_sales
    WHERE year(order_date) = 2023
)
SELECT country, product_line, sales_month,
       sum(if(date_diff('month', order_date, sales_month) = 0, ifnull(total_amount, 0), 0))
           AS actual_revenue,
       sum(if(date_diff('month', order_date, sales_month) = 12, ifnull(total_amount, 0), 0))
           AS year_ago_revenue
FROM series JOIN raw_sales USING (country, product_line)
GROUP BY ALL
