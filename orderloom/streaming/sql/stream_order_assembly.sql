WITH pauses AS (
    SELECT order_number, order_line_number, staged_at,
           staged_at - lag(staged_at) OVER (PARTITION BY order_number ORDER BY staged_at) AS pause
    FROM ${valid_staged_rows}
    WHERE staged_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY order_number ORDER BY staged_at) AS delivery
    FROM pauses
)
SELECT order_number, min(staged_at) AS started_at, max(staged_at) AS ended_at,
       count(*) AS total_rows, count(DISTINCT order_line_number) AS distinct_lines
FROM numbered
GROUP BY order_number, delivery
