WITH months AS ${monthly_sales_trend}
SELECT this.sales_month,
       this.total_revenue AS monthly_revenue,
       this.total_orders AS monthly_orders,
       earlier.total_revenue AS previous_month_revenue,
       (monthly_revenue - previous_month_revenue)::DECIMAL(20,2) AS revenue_change,
       round((revenue_change * 10000000)::BIGINT
             // nullif(previous_month_revenue * 100, 0)::BIGINT * 0.001, 2)
           ::DECIMAL(20,2) AS growth_percentage
FROM months AS this
ASOF LEFT JOIN months AS earlier ON this.sales_month > earlier.sales_month
ORDER BY this.sales_month
