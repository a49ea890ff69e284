SELECT rank() OVER (ORDER BY cents DESC NULLS FIRST) AS revenue_rank,
       label AS product_line, total_orders, unique_customers, unique_products, total_units_sold,
       total_revenue, mean_amount AS avg_transaction_value, revenue_percentage,
       round(cents * 10 // unique_products * 0.001, 2)::DECIMAL(20,2) AS revenue_per_product
FROM ${dimension_totals}
WHERE dimension = 'product_line'
ORDER BY revenue_rank, label NULLS LAST
