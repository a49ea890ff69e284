SELECT label AS deal_size, line_count AS total_transactions, total_orders, unique_customers,
       total_units_sold, total_revenue, mean_amount AS avg_transaction_value, revenue_percentage,
       line_percentage AS transaction_percentage
FROM ${dimension_totals}
WHERE dimension = 'deal_size'
ORDER BY cents DESC NULLS FIRST, label NULLS LAST
