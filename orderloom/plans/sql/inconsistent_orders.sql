SELECT order_number,
       count(*) AS line_count,
       count(DISTINCT order_date) AS order_dates,
       count(DISTINCT nullif(customer_name, 'Unknown Customer')) AS customers,
       count(DISTINCT nullif(country, 'Unknown')) AS countries,
       greatest(max(order_line_number), 0)
           - count(DISTINCT order_line_number) FILTER (order_line_number > 0) AS missing_lines
FROM raw_sales
GROUP BY order_number
HAVING order_dates > 1 OR customers > 1 OR countries > 1 OR missing_lines > 0
