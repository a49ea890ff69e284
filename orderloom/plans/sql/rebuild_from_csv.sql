WITH extract_rows AS MATERIALIZED ${csv_records},
raw_sales AS MATERIALIZED ${clean_sales}
FROM ${publish_sales_reports}
