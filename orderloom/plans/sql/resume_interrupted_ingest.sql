WITH inserted AS (FROM ${clean_sales} ANTI JOIN raw_sales USING (order_number, order_line_number))
SELECT date_trunc('month', order_date)::DATE AS sales_month,
       count(*) AS total_rows,
       count(row_id) AS new_rows,
       count(DISTINCT (order_number, order_line_number)) AS distinct_keys,
       count(*) AS distinct_ids,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue
FROM (FROM raw_sales UNION ALL BY NAME FROM inserted)
GROUP BY sales_month
