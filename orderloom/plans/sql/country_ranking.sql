SELECT label AS country, line_count AS total_lines, total_revenue,
       rank() OVER (ORDER BY cents DESC NULLS FIRST) AS revenue_rank
FROM ${dimension_totals}
WHERE dimension = 'country'
