WITH judged AS ${judged_records},
files AS (
    SELECT file_name, count(*) AS total_rows, count(fault) AS invalid_rows,
           (sum(total_rows) OVER () - total_rows)::BIGINT AS other_rows,
           (sum(invalid_rows) OVER () - invalid_rows)::BIGINT AS other_invalid
    FROM judged
    GROUP BY file_name
),
reasons AS (
    SELECT DISTINCT ON (file_name) file_name, top_reason
    FROM (SELECT file_name, fault[1] AS top_reason, count(*) AS n
          FROM judged WHERE fault IS NOT NULL GROUP BY ALL)
    ORDER BY n DESC, list_position(
        ['invalid_date', 'missing_critical', 'bad_number', 'out_of_range', 'too_long'], top_reason)
)
SELECT file_name, total_rows, invalid_rows,
       round(invalid_rows * 100000 // total_rows * 0.001, 2)::DECIMAL(20,2) AS invalid_percentage,
       round(other_invalid * 100000 // nullif(other_rows, 0) * 0.001, 2)
           ::DECIMAL(20,2) AS others_percentage,
       top_reason,
       total_rows >= 20 AND invalid_rows * other_rows > 2 * other_invalid * total_rows AS alert
FROM files LEFT JOIN reasons USING (file_name)
