WITH days AS (
    SELECT product_code, order_date, product_line
    FROM raw_sales
    WHERE product_line <> 'Uncategorized'
    GROUP BY product_code, order_date, product_line
    QUALIFY row_number() OVER (PARTITION BY product_code, order_date
                               ORDER BY count(*) DESC, product_line) = 1
),
changes AS (
    FROM days
    QUALIFY product_line IS DISTINCT FROM
            lag(product_line) OVER (PARTITION BY product_code ORDER BY order_date)
)
SELECT product_code, (row_number() OVER history)::INT AS version_no, product_line,
       order_date AS valid_from, lead(order_date) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY product_code ORDER BY order_date)
