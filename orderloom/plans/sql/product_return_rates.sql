-- A rate lies below the Wilson interval exactly if the score test rejects it.
WITH products AS (
    SELECT product_code, count(*) AS arrived_lines,
           count(*) FILTER (status = 'Returned') AS returned_lines,
           sum(returned_lines) OVER () / sum(arrived_lines) OVER () AS usual
    FROM raw_sales
    WHERE status IN ('Delivered', 'Returned')
    GROUP BY product_code
)
SELECT product_code, arrived_lines, returned_lines,
       round(returned_lines * 100000 // arrived_lines * 0.001, 2)::DECIMAL(20,2)
           AS return_percentage,
       returned_lines - arrived_lines * usual > 3 * sqrt(arrived_lines * usual * (1 - usual))
           AS alert
FROM products
