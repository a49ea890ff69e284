WITH days AS (
    SELECT DISTINCT customer_name, order_date
    FROM raw_sales
    WHERE customer_name <> 'Unknown Customer' AND order_date <= DATE '2024-06-30'
),
waits AS (
    SELECT (ifnull(later.order_date, DATE '2024-06-30') - days.order_date)::INT AS days_waited,
           count(*) AS ended, count(later.order_date) AS reorders
    FROM days
    ASOF LEFT JOIN days AS later
      ON days.customer_name = later.customer_name AND days.order_date < later.order_date
    GROUP BY days_waited
),
at_risk AS (
    SELECT days_waited, (sum(ended) OVER (ORDER BY days_waited DESC))::BIGINT AS still_waiting,
           reorders
    FROM waits
)
SELECT *, round(1 - product(1 - reorders / still_waiting) OVER (ORDER BY days_waited), 9)
              AS reorder_probability
FROM at_risk
WHERE reorders > 0
ORDER BY days_waited
