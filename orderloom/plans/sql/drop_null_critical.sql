SELECT row_id, ordernumber, orderlinenumber, productcode, quantityordered, priceeach, sales
FROM extract_rows JOIN ${judged_records} USING (row_id)
WHERE fault IS NULL OR fault[1] NOT IN ('invalid_date', 'missing_critical')
