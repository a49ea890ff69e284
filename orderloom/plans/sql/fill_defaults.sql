WITH present AS (
    SELECT row_id,
           if(status IN ${missing_tokens}, NULL, status) AS a,
           if(productline IN ${missing_tokens}, NULL, productline) AS b,
           if(customername IN ${missing_tokens}, NULL, customername) AS c,
           if(country IN ${missing_tokens}, NULL, country) AS d,
           if(dealsize IN ${missing_tokens}, NULL, dealsize) AS e
    FROM extract_rows
)
SELECT row_id,
       coalesce(a, 'Unknown') AS status,
       coalesce(b, 'Uncategorized') AS product_line,
       coalesce(c, 'Unknown Customer') AS customer_name,
       coalesce(d, 'Unknown') AS country,
       coalesce(e, 'Unknown') AS deal_size,
       (5 - list_count([a, b, c, d, e]))::INT AS defaults_used
FROM present
