SELECT * EXCLUDE (fault),
       coalesce(fault[1], if(row_id > first_row_id, 'duplicate', NULL)) AS reject_reason,
       fault[2] AS failed_column,
       fault[3] AS raw_value
FROM (
    SELECT *, min(row_id) FILTER (fault IS NULL)
                  OVER (PARTITION BY order_number, order_line_number) AS first_row_id
    FROM ${judged_records}
)
