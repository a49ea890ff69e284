WITH active AS (
    SELECT customer_name, date_trunc('month', order_date)::DATE AS sales_month,
           sum(ifnull(total_amount, 0)) AS amount,
           min(sales_month) OVER (PARTITION BY customer_name) AS first_month
    FROM raw_sales
    GROUP BY customer_name, sales_month
),
steps AS (
    SELECT coalesce(this.sales_month, prior.sales_month + INTERVAL 1 MONTH)::DATE AS sales_month,
           this.sales_month = this.first_month AS is_new, this.amount AS is_now, prior.amount AS was
    FROM active AS this
    FULL JOIN active AS prior ON this.customer_name IS NOT DISTINCT FROM prior.customer_name
                             AND this.sales_month = prior.sales_month + INTERVAL 1 MONTH
)
SELECT sales_month, ifnull(COLUMNS(* EXCLUDE (sales_month)), 0)::DECIMAL(20,2)
FROM (
    SELECT sales_month,
           sum(was) AS previous_revenue,
           sum(is_now) FILTER (is_new) AS new_revenue,
           sum(is_now) FILTER (NOT is_new AND was IS NULL) AS returning_revenue,
           sum(is_now - was) FILTER (is_now > was) AS expansion,
           sum(was - is_now) FILTER (is_now < was) AS contraction,
           sum(was) FILTER (is_now IS NULL) AS lapsed_revenue,
           sum(is_now) AS revenue
    FROM steps
    GROUP BY sales_month
)
