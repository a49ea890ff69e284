SELECT received_at::DATE AS received_date,
       count(*) AS total_rows,
       count(*) FILTER (fault[1] = 'invalid_date') AS invalid_date_rows,
       count(*) FILTER (fault[1] = 'missing_critical') AS missing_critical_rows,
       count(*) FILTER (fault[1] = 'bad_number') AS bad_number_rows,
       count(*) FILTER (fault[1] = 'out_of_range') AS out_of_range_rows,
       count(*) FILTER (fault[1] = 'too_long') AS too_long_rows,
       round(count(fault) * 100000 // total_rows * 0.001, 2)::DECIMAL(20,2) AS invalid_percentage
FROM ${judged_records} JOIN extract_rows USING (row_id)
GROUP BY received_date
