FROM ${customer_totals}
ORDER BY total_revenue DESC NULLS FIRST, customer_name NULLS LAST, country NULLS LAST
LIMIT 10
