-- Every line of every file, split into unquoted fields, beside its file's header.
WITH decoded AS (
    SELECT file_name, line_no,
           regexp_replace(
               ifnull(array_to_string(list_transform(regexp_extract_all(hex(line_bytes), '..'),
                                                     lambda code: chr(('0x' || code)::INT)), ''),
                      ''),
               '\r$', '') AS line
    FROM csv_lines
),
split AS (
    SELECT file_name, line_no,
           trim(line, ' ') <> '' AS filled,
           len(regexp_extract_all(line, '"')) % 2 = 1 AS unbalanced,
           list_transform(
               regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*)?[^,]*)', 1),
               lambda field: if(starts_with(field, '"'),
                   replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                       || regexp_replace(field, '^"(?:[^"]|"")*"?', ''),
                   field)) AS fields
    FROM decoded
),
headers AS (
    SELECT file_name,
           min(line_no) FILTER (filled) AS header_no,
           ifnull(arg_min(fields, line_no) FILTER (filled), []) AS header
    FROM split
    GROUP BY file_name
)
SELECT file_name, line_no, fields, header,
       list_filter(['ORDERNUMBER', 'ORDERLINENUMBER', 'ORDERDATE', 'STATUS', 'PRODUCTCODE',
                    'PRODUCTLINE', 'CUSTOMERNAME', 'COUNTRY', 'QUANTITYORDERED', 'PRICEEACH',
                    'SALES', 'DEALSIZE'], lambda name: NOT list_contains(header, name)) AS missing,
       filled AND line_no > header_no AS is_record,
       unbalanced OR len(fields) > len(header) AS malformed
FROM split JOIN headers USING (file_name)
