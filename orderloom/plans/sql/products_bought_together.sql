WITH members AS (
    SELECT order_number, product_code, count(*) OVER (PARTITION BY product_code) AS baskets
    FROM (SELECT DISTINCT order_number, product_code FROM raw_sales)
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       pair_orders / orders_a AS confidence_a_to_b,
       pair_orders / orders_b AS confidence_b_to_a,
       pair_orders * (SELECT count(DISTINCT order_number) FROM members) / (orders_a * orders_b)
           AS lift
FROM members AS a JOIN members AS b USING (order_number)
WHERE a.product_code < b.product_code
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 5
