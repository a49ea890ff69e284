SELECT country, grain, date_trunc(grain, order_date)::DATE AS period_start,
       count(*) AS total_lines, count(DISTINCT customer_name) AS customers
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM raw_sales)
GROUP BY ALL
