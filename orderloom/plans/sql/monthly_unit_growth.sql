SELECT sales_month, total_units_sold AS units,
       lag(units) OVER (ORDER BY sales_month) AS previous_units,
       round((units - previous_units) * 100000 // nullif(previous_units, 0) * 0.001, 2)
           ::DECIMAL(20,2) AS growth_percentage
FROM ${monthly_sales_trend}
