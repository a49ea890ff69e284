SELECT date_trunc('month', order_date)::DATE AS sales_month,
       count(*) AS total_lines,
       count(*) - count(created_at) AS unstamped_lines,
       count(*) FILTER (late) AS late_lines,
       ifnull(sum(total_amount), 0)::DECIMAL(20,2) AS total_revenue,
       ifnull(sum(total_amount) FILTER (late), 0)::DECIMAL(20,2) AS late_revenue,
       round((late_revenue * 10000000)::BIGINT // nullif(total_revenue * 100, 0)::BIGINT * 0.001, 2)
           ::DECIMAL(20,2) AS late_percentage,
       max(created_at::DATE - order_date)::INT AS max_delay_days
FROM (SELECT *, created_at::DATE > last_day(order_date) + 7 AS late FROM raw_sales)
GROUP BY sales_month
