WITH fates AS (
    SELECT file_name, r.total_amount,
           CASE WHEN reject_reason = 'duplicate' THEN 'duplicate'
                WHEN reject_reason IS NOT NULL THEN 'invalid'
                WHEN id IS NOT NULL THEN 'already_stored'
                ELSE 'inserted' END AS fate
    FROM ${record_outcomes} AS r LEFT JOIN raw_sales USING (order_number, order_line_number)
)
SELECT file_name, count(*) AS rows_delivered,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'already_stored') AS already_stored_rows,
       count(*) FILTER (fate = 'inserted') AS inserted_rows,
       sum(if(fate = 'duplicate', total_amount, 0))::DECIMAL(20,2) AS duplicate_amount,
       sum(if(fate = 'already_stored', total_amount, 0))::DECIMAL(20,2) AS already_stored_amount,
       sum(if(fate = 'inserted', total_amount, 0))::DECIMAL(20,2) AS inserted_amount
FROM fates
GROUP BY file_name
