WITH lines AS (
    SELECT id, product_code, order_date, if(product_line <> 'Uncategorized', id, NULL) AS known_id
    FROM raw_sales
),
gaps AS (
    SELECT *, coalesce(lag(known_id IGNORE NULLS) OVER history,
                       lead(known_id IGNORE NULLS) OVER history) AS donor_id
    FROM lines
    WINDOW history AS (PARTITION BY product_code ORDER BY order_date, id)
    QUALIFY known_id IS NULL
)
SELECT gaps.id, gaps.product_code, gaps.order_date,
       donor.product_line AS repaired_product_line, donor_id
FROM gaps LEFT JOIN raw_sales AS donor ON donor.id = donor_id
