WITH stacked(report, group_label, second_key, total_orders, total_revenue, ranked_by) AS (
    SELECT 'q1_monthly_sales_trend', sales_month::VARCHAR, NULL, total_orders, total_revenue, NULL
    FROM ${monthly_sales_trend}
    UNION ALL
    SELECT 'q2_top_products', product_code, product_line, times_ordered, total_revenue,
           total_revenue
    FROM ${top_products}
    UNION ALL
    SELECT 'q3_top_customers', customer_name, country, total_orders, total_revenue, total_revenue
    FROM ${top_customers}
    UNION ALL
    SELECT 'q4_sales_by_country', country, NULL, total_orders, total_revenue, total_revenue
    FROM ${sales_by_country}
    UNION ALL
    SELECT 'q5_month_over_month_growth', sales_month::VARCHAR, NULL, monthly_orders,
           monthly_revenue, NULL
    FROM ${month_over_month_growth}
    UNION ALL
    SELECT 'q6_deal_size_analysis', deal_size, NULL, total_orders, total_revenue, total_revenue
    FROM ${deal_size_analysis}
    UNION ALL
    SELECT 'q7_product_line_performance', product_line, NULL, total_orders, total_revenue,
           total_revenue
    FROM ${product_line_performance}
)
SELECT report,
       (row_number() OVER (
           PARTITION BY report
           ORDER BY ranked_by DESC NULLS FIRST, group_label NULLS LAST, second_key NULLS LAST
       ))::INT AS row_position,
       group_label, total_orders, total_revenue
FROM stacked
