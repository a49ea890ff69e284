-- An extra row of nulls, which isn't counted, lists the rules even for an empty table.
WITH offered AS (FROM staged_sales UNION ALL BY NAME SELECT NULL AS stage_id),
staged_sales AS (FROM offered)
SELECT rule, column_name, count(stage_id) FILTER (broken) AS n_rows
FROM ${staged_checks}
GROUP BY rule, column_name
UNION ALL
SELECT 'unique', 'order_number,order_line_number', ifnull(sum(copies - 1), 0)::BIGINT
FROM (
    SELECT count(*) AS copies
    FROM staged_sales
    WHERE order_number IS NOT NULL AND order_line_number IS NOT NULL
    GROUP BY order_number, order_line_number
)
