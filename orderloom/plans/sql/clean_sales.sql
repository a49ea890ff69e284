SELECT order_number, order_line_number, order_date, status, product_code, product_line,
       customer_name, country, quantity, unit_price, total_amount, deal_size, row_id
FROM ${record_outcomes}
WHERE reject_reason IS NULL
