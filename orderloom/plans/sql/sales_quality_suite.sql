-- An extra row of nulls, which isn't checked, lists the expectations even for an empty table.
WITH failures AS (
    SELECT id,
           quantity + unit_price + total_amount IS NULL AS amounts_present,
           abs(quantity::DECIMAL(20,0) * unit_price - total_amount) > 0.01 AS amount_matches,
           nullif(customer_name, 'Unknown Customer') IS NULL AS customer_known,
           nullif(product_line, 'Uncategorized') IS NULL AS product_line_known,
           customer_name LIKE ' %' OR customer_name LIKE '% ' AS customer_trimmed,
           order_date > created_at::DATE AS dated_before_load
    FROM raw_sales
    UNION ALL BY NAME
    SELECT NULL AS id
),
checks AS (
    FROM failures UNPIVOT INCLUDE NULLS (failed FOR expectation IN (COLUMNS(* EXCLUDE (id))))
)
SELECT expectation,
       count(failed) AS rows_checked,
       count(*) FILTER (failed) AS rows_failed,
       round(rows_failed * 100000 // nullif(rows_checked, 0) * 0.001, 2)
           ::DECIMAL(20,2) AS failed_percentage,
       rows_failed * 100 <= rows_checked AS passed,
       min(id) FILTER (failed) AS first_failed_id
FROM checks
GROUP BY expectation
