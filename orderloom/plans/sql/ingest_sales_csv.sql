WITH extract_rows AS MATERIALIZED ${csv_records},
cleaned AS MATERIALIZED ${clean_sales},
inserted AS (FROM cleaned ANTI JOIN raw_sales USING (order_number, order_line_number)),
loaded AS (FROM raw_sales UNION ALL BY NAME FROM inserted)
SELECT (SELECT count(*) FROM extract_rows) AS rows_read,
       (SELECT count(*) FROM cleaned) AS rows_clean,
       (SELECT count(*) FROM inserted) AS rows_inserted,
       * EXCLUDE (countries, covered_months)
FROM (WITH raw_sales AS (FROM loaded) FROM ${table_profile})
