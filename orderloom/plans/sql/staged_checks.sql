-- One row per staged row and rule.
SELECT stage_id, batch_id, c[1] AS rule, c[2] AS column_name, c[3] AS offered_value,
       c[4] IS TRUE AS broken
FROM (
    SELECT stage_id, batch_id, unnest([
        ('not_null', 'order_number', NULL::VARCHAR, order_number IS NULL),
        ('not_null', 'order_line_number', NULL, order_line_number IS NULL),
        ('not_null', 'order_date', NULL, order_date IS NULL),
        ('not_null', 'product_code', NULL, product_code IS NULL),
        ('range', 'quantity', quantity::VARCHAR, quantity < 1),
        ('range', 'unit_price', unit_price::VARCHAR, unit_price <= -0.005),
        ('range', 'total_amount', total_amount::VARCHAR, total_amount <= -0.005),
        ('length', 'status', status, length(status) > 50),
        ('length', 'product_code', product_code, length(product_code) > 50),
        ('length', 'product_line', product_line, length(product_line) > 100),
        ('length', 'customer_name', customer_name, length(customer_name) > 255),
        ('length', 'country', country, length(country) > 100),
        ('length', 'deal_size', deal_size, length(deal_size) > 20),
        ('overflow', 'order_line_number', NULL,
         order_line_number IS DISTINCT FROM try_cast(order_line_number AS INT)),
        ('overflow', 'quantity', NULL, quantity IS DISTINCT FROM try_cast(quantity AS INT)),
        ('overflow', 'unit_price', NULL, abs(unit_price) >= 99999999.995),
        ('overflow', 'total_amount', NULL, abs(total_amount) >= 99999999.995)
    ]) AS c
    FROM staged_sales
)
