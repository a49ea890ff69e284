WITH events AS (
    SELECT order_number, order_line_number, status, NULL::BIGINT AS stage_id FROM raw_sales
    UNION ALL
    SELECT order_number, order_line_number, status, stage_id FROM ${valid_staged_rows}
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_number, order_line_number
                              ORDER BY stage_id NULLS FIRST)
           - row_number() OVER (PARTITION BY order_number, order_line_number, status
                                ORDER BY stage_id NULLS FIRST) AS island
    FROM events
),
versions AS (
    SELECT order_number, order_line_number, status, count(*) AS observations,
           first(stage_id ORDER BY stage_id NULLS FIRST) AS from_stage_id
    FROM islands
    GROUP BY order_number, order_line_number, status, island
)
SELECT order_number, order_line_number,
       (row_number() OVER history)::INT AS version_no,
       status, from_stage_id,
       lead(from_stage_id) OVER history AS to_stage_id,
       observations,
       to_stage_id IS NULL AS is_current
FROM versions
WINDOW history AS (PARTITION BY order_number, order_line_number ORDER BY from_stage_id NULLS FIRST)
