SELECT product_code, count(*) AS total_lines FROM raw_sales GROUP BY product_code
