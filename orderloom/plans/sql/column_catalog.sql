-- An extra row of nulls, which isn't counted, lists the columns even of an empty table.
WITH cells AS (
    SELECT id,
           unnest(['id', 'order_number', 'order_line_number', 'quantity', 'unit_price',
                   'total_amount', 'order_date', 'created_at', 'status', 'product_code',
                   'product_line', 'customer_name', 'country', 'deal_size']) AS column_name,
           unnest([id::VARCHAR, order_number::VARCHAR, order_line_number::VARCHAR,
                   quantity::VARCHAR, unit_price::VARCHAR, total_amount::VARCHAR,
                   order_date::VARCHAR, strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), status,
                   product_code, product_line, customer_name, country, deal_size]) AS shown,
           unnest([id, order_number, order_line_number, quantity, unit_price, total_amount,
                   epoch_us(order_date), epoch_us(created_at)]) AS number
    FROM (FROM raw_sales UNION ALL BY NAME SELECT NULL AS id)
),
counts AS (SELECT column_name, shown, number, count(id) AS n FROM cells GROUP BY ALL)
SELECT column_name,
       ifnull(sum(n) FILTER (shown IS NULL), 0)::BIGINT AS null_count,
       count(shown) AS distinct_count,
       first(shown ORDER BY number, shown) FILTER (shown IS NOT NULL) AS min_value,
       last(shown ORDER BY number, shown) FILTER (shown IS NOT NULL) AS max_value,
       first(shown ORDER BY n DESC, number, shown) FILTER (shown IS NOT NULL) AS top_value,
       ifnull(max(n) FILTER (shown IS NOT NULL), 0) AS top_count,
       (max(length(shown)) FILTER (number IS NULL))::INT AS max_length
FROM counts
GROUP BY column_name
