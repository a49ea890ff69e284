SELECT count(*) AS total_records,
       min(order_date) AS earliest_date,
       max(order_date) AS latest_date,
       sum(total_amount)::DECIMAL(20,2) AS total_sales,
       count(DISTINCT customer_name) AS unique_customers,
       count(DISTINCT product_line) AS product_lines,
       count(DISTINCT country) AS countries,
       count(DISTINCT date_trunc('month', order_date)) AS covered_months
FROM raw_sales
