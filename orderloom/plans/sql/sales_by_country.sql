SELECT label AS country, total_orders, unique_customers, total_units_sold, total_revenue,
       mean_amount AS avg_order_line_value, revenue_percentage
FROM ${dimension_totals}
WHERE dimension = 'country'
ORDER BY cents DESC NULLS FIRST, label NULLS LAST
