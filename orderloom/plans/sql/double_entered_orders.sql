WITH contents AS (
    SELECT order_number, count(*) AS line_count, sum(total_amount)::DECIMAL(20,2) AS order_revenue,
           list_sort(list((order_date, customer_name, product_code, quantity, total_amount)))
               AS content
    FROM raw_sales
    GROUP BY order_number
)
SELECT order_number, min(order_number) OVER (PARTITION BY content) AS original_order_number,
       line_count, order_revenue
FROM contents
QUALIFY order_number <> original_order_number
