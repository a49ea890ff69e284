SELECT * REPLACE (try_cast(order_line_number AS INT) AS order_line_number,
                  try_cast(quantity AS INT) AS quantity,
                  try_cast(round(unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
                  try_cast(round(total_amount, 2) AS DECIMAL(10,2)) AS total_amount)
FROM staged_sales
WHERE stage_id NOT IN (SELECT stage_id FROM ${staged_checks} WHERE broken)
