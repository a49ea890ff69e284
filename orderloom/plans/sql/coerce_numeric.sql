-- Exact for numbers with up to fifteen decimal places.
WITH numbers AS (
    SELECT row_id,
           list_transform(
               [ordernumber, orderlinenumber, quantityordered, priceeach, sales],
               lambda field: if(
                   regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
                   try_cast(field AS DECIMAL(38,15)), NULL)) AS n
    FROM extract_rows
)
SELECT row_id,
       if(n[1] = floor(n[1]), try_cast(n[1] AS BIGINT), NULL) AS order_number,
       if(n[2] = floor(n[2]), try_cast(n[2] AS INT), NULL) AS order_line_number,
       if(n[3] = floor(n[3]), try_cast(n[3] AS INT), NULL) AS quantity,
       try_cast(round(n[4], 2) AS DECIMAL(10,2)) AS unit_price,
       try_cast(round(n[5], 2) AS DECIMAL(10,2)) AS total_amount
FROM numbers
