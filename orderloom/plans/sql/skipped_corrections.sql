SELECT row_id, order_number, order_line_number, s.id AS stored_id,
       concat_ws(',',
           if(r.order_date = s.order_date, NULL, 'order_date'),
           if(r.status = s.status, NULL, 'status'),
           if(r.product_code = s.product_code, NULL, 'product_code'),
           if(r.product_line = s.product_line, NULL, 'product_line'),
           if(r.customer_name = s.customer_name, NULL, 'customer_name'),
           if(r.country = s.country, NULL, 'country'),
           if(r.quantity = s.quantity, NULL, 'quantity'),
           if(r.unit_price = s.unit_price, NULL, 'unit_price'),
           if(r.total_amount = s.total_amount, NULL, 'total_amount'),
           if(r.deal_size = s.deal_size, NULL, 'deal_size')) AS changed_columns,
       (r.total_amount - s.total_amount)::DECIMAL(20,2) AS amount_difference
FROM ${judged_records} AS r
JOIN raw_sales AS s USING (order_number, order_line_number)
WHERE fault IS NULL AND changed_columns <> ''
