SELECT row_id, order_number, order_line_number, quantity, unit_price, total_amount
FROM ${judged_records}
WHERE fault IS NULL OR fault[1] = 'too_long'
