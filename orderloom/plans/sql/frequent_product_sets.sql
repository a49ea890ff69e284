WITH RECURSIVE totals AS (SELECT count(DISTINCT order_number) AS n FROM raw_sales),
singles AS (
    SELECT product_code, list(DISTINCT order_number) AS baskets, (FROM totals) AS n
    FROM raw_sales
    GROUP BY product_code
),
grown(products, baskets, n) AS (
    SELECT [product_code], baskets, n FROM singles WHERE len(baskets) >= greatest(10, n / 1000)
    UNION ALL
    SELECT list_append(products, product_code), list(DISTINCT order_number), n
    FROM (SELECT products, n, unnest(baskets) AS order_number FROM grown)
    JOIN raw_sales USING (order_number)
    WHERE product_code > products[-1] AND len(products) < 5
    GROUP BY products, product_code, n
    HAVING count(DISTINCT order_number) >= greatest(10, n / 1000)
)
SELECT products, len(products)::INT AS set_size, len(baskets) AS total_orders,
       len(baskets) / n AS support
FROM grown
WHERE len(products) > 1
