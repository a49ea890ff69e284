-- Each month's lines are set beside a copy of all stored lines, and every value is compared.
WITH feed AS (
    SELECT clean.*, date_trunc('month', received_at)::DATE AS received_month
    FROM ${clean_sales} AS clean JOIN extract_rows USING (row_id)
),
sides AS (
    SELECT *, true AS is_feed FROM feed
    UNION ALL BY NAME
    SELECT *, false AS is_feed FROM raw_sales, (SELECT DISTINCT received_month FROM feed)
),
texts AS (
    SELECT received_month, column_name,
           count(*) FILTER (is_feed) AS fed, count(*) FILTER (NOT is_feed) AS kept,
           fed / sum(fed) OVER report - kept / nullif(sum(kept) OVER report, 0) AS difference
    FROM (SELECT received_month, is_feed, status, product_code, product_line, country, deal_size
          FROM sides)
    UNPIVOT (cell FOR column_name IN (status, product_code, product_line, country, deal_size))
    GROUP BY received_month, column_name, cell
    WINDOW report AS (PARTITION BY received_month, column_name)
),
numbers AS (
    SELECT received_month, column_name,
           count(*) FILTER (is_feed) AS fed, count(*) FILTER (NOT is_feed) AS kept,
           sum(fed) OVER so_far / sum(fed) OVER report
               - sum(kept) OVER so_far / nullif(sum(kept) OVER report, 0) AS difference
    FROM (SELECT received_month, is_feed, quantity, unit_price, total_amount FROM sides)
    UNPIVOT (cell FOR column_name IN (quantity, unit_price, total_amount))
    GROUP BY received_month, column_name, cell
    WINDOW report AS (PARTITION BY received_month, column_name),
           so_far AS (PARTITION BY received_month, column_name ORDER BY cell)
)
SELECT received_month, column_name, sum(fed)::BIGINT AS feed_rows,
       sum(if(kept = 0, fed, 0))::BIGINT AS unseen_rows, sum(abs(difference)) / 2 AS distance
FROM texts GROUP BY received_month, column_name
UNION ALL
SELECT received_month, column_name, sum(fed)::BIGINT, NULL, max(abs(difference))
FROM numbers GROUP BY received_month, column_name
