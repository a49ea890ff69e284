SELECT count(*) AS initial_rows,
       count(*) FILTER (reject_reason = 'invalid_date') AS invalid_date_rows,
       count(*) FILTER (reject_reason = 'missing_critical') AS missing_critical_rows,
       count(*) FILTER (reject_reason = 'bad_number') AS bad_number_rows,
       count(*) FILTER (reject_reason = 'out_of_range') AS out_of_range_rows,
       count(*) FILTER (reject_reason = 'too_long') AS too_long_rows,
       count(*) FILTER (reject_reason = 'duplicate') AS duplicate_rows,
       count(*) FILTER (reject_reason IS NULL) AS final_rows,
       count(reject_reason) AS rows_removed,
       round(rows_removed * 10000 // nullif(initial_rows, 0) * 0.01, 1)
           ::DECIMAL(4,1) AS removed_percentage
FROM ${record_outcomes}
