WITH points AS (
    SELECT product_line, product_code, ln(total_amount::DOUBLE / quantity) AS x, ln(quantity) AS y,
           x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM raw_sales
    WHERE quantity > 0 AND total_amount > 0
    WINDOW product AS (PARTITION BY product_line, product_code)
)
SELECT product_line, count(*) AS lines_used, count(DISTINCT product_code) AS products,
       if(sum(dx * dx) < 1e-9, NULL, sum(dx * dy) / sum(dx * dx)) AS elasticity
FROM points
GROUP BY product_line
