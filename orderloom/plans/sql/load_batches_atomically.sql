WITH offered AS (
    SELECT *, stage_id IN (SELECT stage_id FROM ${staged_checks} WHERE broken) AS invalid
    FROM staged_sales
),
inserted AS (
    SELECT DISTINCT ON (order_number, order_line_number) stage_id
    FROM offered ANTI JOIN raw_sales USING (order_number, order_line_number)
    WHERE batch_id NOT IN (SELECT batch_id FROM offered WHERE invalid)
    ORDER BY batch_id, stage_id
)
SELECT batch_id,
       if(bool_or(invalid), 'rolled_back', 'committed') AS outcome,
       count(*) AS rows_offered,
       count(*) FILTER (invalid) AS rows_invalid,
       count(inserted.stage_id) AS rows_inserted,
       if(bool_or(invalid), 0, rows_offered - rows_inserted) AS rows_skipped,
       ((SELECT count(*) FROM raw_sales) + sum(rows_inserted) OVER (ORDER BY batch_id))
           ::BIGINT AS total_rows_after
FROM offered LEFT JOIN inserted USING (stage_id)
GROUP BY batch_id
