SELECT date_trunc('month', order_date)::DATE AS sales_month,
       count(id) AS stored_lines,
       count(action) - count(id) AS line_change,
       sum(if(action IS NULL, ifnull(total_amount, 0), 0))::DECIMAL(20,2) AS stored_revenue,
       sum(if(action IS NULL, -1, 1) * ifnull(total_amount, 0))::DECIMAL(20,2) AS revenue_change,
       sum(if(action IS NULL, 0, ifnull(total_amount, 0)))::DECIMAL(20,2) AS restated_revenue
FROM (FROM raw_sales UNION ALL BY NAME FROM ${upsert_corrections})
GROUP BY sales_month
ORDER BY sales_month
