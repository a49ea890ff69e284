WITH loaded AS MATERIALIZED ${append_ignore_conflicts}
SELECT *, sales_month IN (SELECT date_trunc('month', order_date) FROM loaded WHERE is_new)
              AS refreshed
FROM (WITH raw_sales AS (FROM loaded) FROM ${monthly_sales_trend})
