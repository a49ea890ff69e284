WITH kept AS (SELECT * EXCLUDE (id, created_at) FROM raw_sales),
latest AS (
    SELECT * EXCLUDE (stage_id, batch_id, staged_at)
    FROM ${valid_staged_rows}
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY order_number, order_line_number)
),
changed AS (FROM latest EXCEPT FROM kept)
SELECT *, 'unchanged' AS action FROM kept ANTI JOIN changed USING (order_number, order_line_number)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN kept USING (order_number, order_line_number)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN kept USING (order_number, order_line_number)
