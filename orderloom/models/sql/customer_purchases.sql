-- What recommendations learn from, and what they are measured against.
SELECT DISTINCT customer_name, product_code, order_date <= '2023-12-31' AS is_history
FROM raw_sales
WHERE customer_name <> 'Unknown Customer'
