WITH dated AS (
    SELECT row_id, file_name, order_number, orderdate, order_date,
           if(regexp_full_match(orderdate, ' *\d\d?/\d\d?/\d{4} *') AND day(order_date) <= 12,
              try(make_date(year(order_date), day(order_date), month(order_date))),
              order_date) AS likely_date
    FROM extract_rows
    JOIN ${parse_mixed_dates} USING (row_id)
    JOIN ${coerce_numeric} USING (row_id)
    WHERE order_number IS NOT NULL AND order_date IS NOT NULL
),
orders AS (
    SELECT order_number, list(DISTINCT order_date) AS certain_dates
    FROM dated
    WHERE likely_date = order_date
    GROUP BY order_number
)
SELECT dated.*
FROM dated JOIN orders USING (order_number)
WHERE list_contains(certain_dates, likely_date) AND NOT list_contains(certain_dates, order_date)
