WITH records AS (
    SELECT date_trunc('month', received_at)::DATE AS run_month, r.file_name, id,
           if(fault IS NULL, order_number || '/' || order_line_number, NULL) AS valid_key,
           min(run_month) OVER (PARTITION BY valid_key) AS first_run
    FROM ${judged_records}
    JOIN extract_rows AS r USING (row_id)
    LEFT JOIN raw_sales USING (order_number, order_line_number)
)
SELECT run_month,
       count(DISTINCT file_name) AS files_read,
       count(*) AS rows_read,
       count(DISTINCT valid_key) AS rows_clean,
       count(DISTINCT valid_key) FILTER (id IS NULL AND run_month = first_run) AS rows_inserted,
       rows_clean - rows_inserted AS rows_skipped,
       ((SELECT count(*) FROM raw_sales) + sum(rows_inserted) OVER (ORDER BY run_month))
           ::BIGINT AS total_rows_after
FROM records
GROUP BY run_month
