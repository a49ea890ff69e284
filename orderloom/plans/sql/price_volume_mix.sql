-- Amounts are in whole cents until the end; 2a // b - a // b is a / b, halves away from zero.
WITH sold AS (FROM raw_sales WHERE quantity > 0 AND total_amount IS NOT NULL),
yearly AS (
    SELECT product_line, product_code, year(order_date)::INT AS sales_year,
           sum(quantity) AS units, (sum(total_amount) * 100)::HUGEINT AS cents
    FROM sold
    WHERE order_date <= DATE '2024-06-30'
    GROUP BY ALL
),
earlier AS (
    SELECT product_line, product_code, year(order_date)::INT AS sales_year,
           sum(quantity) AS units, (sum(total_amount) * 100)::HUGEINT AS cents
    FROM sold
    WHERE order_date <= DATE '2023-06-30'
    GROUP BY ALL
),
lines AS (
    SELECT coalesce(n.product_line, o.product_line) AS product_line,
           coalesce(n.sales_year, o.sales_year + 1) AS sales_year,
           ifnull(sum(o.cents), 0) AS all_old,
           ifnull(sum(n.cents), 0) AS all_new,
           ifnull(sum(o.cents) FILTER (n.units > 0), 0) AS kept_old,
           ifnull(sum(n.cents) FILTER (o.units > 0), 0) AS kept_new,
           sum(o.units) FILTER (n.units > 0) AS old_units,
           sum(n.units) FILTER (o.units > 0) AS new_units,
           ifnull(2 * kept_old * new_units // old_units - kept_old * new_units // old_units, 0)
               AS at_old_mix,
           ifnull(sum(2 * o.cents * n.units // o.units - o.cents * n.units // o.units), 0)
               AS at_old_prices
    FROM yearly AS n
    FULL JOIN earlier AS o
           ON n.product_line IS NOT DISTINCT FROM o.product_line
          AND n.product_code = o.product_code AND n.sales_year = o.sales_year + 1
    GROUP BY 1, 2
)
SELECT product_line, sales_year,
       (all_old * 0.01)::DECIMAL(20,2) AS previous_revenue,
       ((at_old_mix - kept_old) * 0.01)::DECIMAL(20,2) AS volume_effect,
       ((at_old_prices - at_old_mix) * 0.01)::DECIMAL(20,2) AS mix_effect,
       ((kept_new - at_old_prices) * 0.01)::DECIMAL(20,2) AS price_effect,
       ((all_new - kept_new - all_old + kept_old) * 0.01)::DECIMAL(20,2) AS range_effect,
       (all_new * 0.01)::DECIMAL(20,2) AS revenue
FROM lines
