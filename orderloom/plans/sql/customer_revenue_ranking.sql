WITH totals AS (
    SELECT customer_name, country, total_revenue, (total_revenue * 100)::HUGEINT AS cents,
           nullif(sum(cents) OVER (), 0) AS all_cents
    FROM ${customer_totals}
    WHERE total_revenue IS NOT NULL
)
SELECT customer_name, country, total_revenue,
       rank() OVER richest AS revenue_rank,
       round((cents * 1000000000 // all_cents)::BIGINT * 0.0000001, 6)
           ::DECIMAL(20,6) AS revenue_percentage,
       round((sum(cents) OVER richest * 1000000000 // all_cents)::BIGINT * 0.0000001, 6)
           ::DECIMAL(20,6) AS cumulative_percentage
FROM totals
WINDOW richest AS (ORDER BY cents DESC)
