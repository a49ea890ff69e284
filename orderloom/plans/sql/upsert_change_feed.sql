SELECT order_number, order_line_number, action AS change,
       if(action = 'updated', concat_ws(',',
           if(n.order_date IS DISTINCT FROM o.order_date, 'order_date', NULL),
           if(n.status IS DISTINCT FROM o.status, 'status', NULL),
           if(n.product_code IS DISTINCT FROM o.product_code, 'product_code', NULL),
           if(n.product_line IS DISTINCT FROM o.product_line, 'product_line', NULL),
           if(n.customer_name IS DISTINCT FROM o.customer_name, 'customer_name', NULL),
           if(n.country IS DISTINCT FROM o.country, 'country', NULL),
           if(n.quantity IS DISTINCT FROM o.quantity, 'quantity', NULL),
           if(n.unit_price IS DISTINCT FROM o.unit_price, 'unit_price', NULL),
           if(n.total_amount IS DISTINCT FROM o.total_amount, 'total_amount', NULL),
           if(n.deal_size IS DISTINCT FROM o.deal_size, 'deal_size', NULL)
       ), NULL) AS changed_columns,
       (ifnull(n.total_amount, 0) - ifnull(o.total_amount, 0))::DECIMAL(20,2) AS amount_difference
FROM ${upsert_corrections} AS n LEFT JOIN raw_sales AS o USING (order_number, order_line_number)
WHERE action <> 'unchanged'
