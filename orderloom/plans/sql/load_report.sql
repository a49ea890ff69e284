SELECT rows_offered, rows_offered - rows_valid AS rows_invalid,
       rows_valid - rows_inserted AS rows_skipped, rows_inserted, total_rows_after
FROM (
    SELECT (SELECT count(*) FROM staged_sales) AS rows_offered,
           (SELECT count(*) FROM ${valid_staged_rows}) AS rows_valid,
           count(*) FILTER (is_new) AS rows_inserted,
           count(*) AS total_rows_after
    FROM ${append_ignore_conflicts}
)
