SELECT * EXCLUDE (created_at)
FROM raw_sales
WHERE year(order_date) = 2023
  AND product_line IN ('Garden Tools', 'Kitchenware')
  AND country IN ('Veldoria', 'Lusmeria')
  AND status = 'Delivered'
