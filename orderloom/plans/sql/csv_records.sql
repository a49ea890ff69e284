-- The sound records of loadable files, numbered in input order.
WITH records AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, file_name, header,
           list_transform(fields, lambda field: if(list_contains(tokens, field), NULL, field)) AS f
    FROM (SELECT *, array${missing_tokens} AS tokens FROM ${csv_fields})
    WHERE is_record AND NOT malformed AND len(missing) = 0
)
SELECT row_id, file_name,
       f[list_position(header, 'ORDERNUMBER')] AS ordernumber,
       f[list_position(header, 'ORDERLINENUMBER')] AS orderlinenumber,
       f[list_position(header, 'ORDERDATE')] AS orderdate,
       f[list_position(header, 'STATUS')] AS status,
       f[list_position(header, 'PRODUCTCODE')] AS productcode,
       f[list_position(header, 'PRODUCTLINE')] AS productline,
       f[list_position(header, 'CUSTOMERNAME')] AS customername,
       f[list_position(header, 'COUNTRY')] AS country,
       f[list_position(header, 'QUANTITYORDERED')] AS quantityordered,
       f[list_position(header, 'PRICEEACH')] AS priceeach,
       f[list_position(header, 'SALES')] AS sales,
       f[list_position(header, 'DEALSIZE')] AS dealsize
FROM records
