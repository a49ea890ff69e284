FROM ${monthly_sales_trend} ORDER BY sales_month
