SELECT deal_size, list(total_amount ORDER BY total_amount) AS amounts
FROM raw_sales
WHERE total_amount IS NOT NULL
GROUP BY deal_size
