-- Every record with its cleaned values and the first rule and field that it breaks.
SELECT row_id, r.file_name, order_number, order_line_number, order_date, t.status,
       productcode AS product_code, product_line, customer_name, t.country,
       quantity, unit_price, total_amount, deal_size,
       CASE WHEN order_date IS NULL THEN ['invalid_date', 'orderdate', orderdate]
            WHEN ifnull(ordernumber, '') IN ${missing_tokens}
                THEN ['missing_critical', 'ordernumber', ordernumber]
            WHEN ifnull(orderlinenumber, '') IN ${missing_tokens}
                THEN ['missing_critical', 'orderlinenumber', orderlinenumber]
            WHEN ifnull(productcode, '') IN ${missing_tokens}
                THEN ['missing_critical', 'productcode', productcode]
            WHEN ifnull(quantityordered, '') IN ${missing_tokens}
                THEN ['missing_critical', 'quantityordered', quantityordered]
            WHEN ifnull(priceeach, '') IN ${missing_tokens}
                THEN ['missing_critical', 'priceeach', priceeach]
            WHEN ifnull(sales, '') IN ${missing_tokens} THEN ['missing_critical', 'sales', sales]
            WHEN order_number IS NULL THEN ['bad_number', 'ordernumber', ordernumber]
            WHEN order_line_number IS NULL THEN ['bad_number', 'orderlinenumber', orderlinenumber]
            WHEN quantity IS NULL THEN ['bad_number', 'quantityordered', quantityordered]
            WHEN unit_price IS NULL THEN ['bad_number', 'priceeach', priceeach]
            WHEN total_amount IS NULL THEN ['bad_number', 'sales', sales]
            WHEN quantity <= 0 THEN ['out_of_range', 'quantityordered', quantityordered]
            WHEN try_cast(priceeach AS DOUBLE) < 0 THEN ['out_of_range', 'priceeach', priceeach]
            WHEN try_cast(sales AS DOUBLE) < 0 THEN ['out_of_range', 'sales', sales]
            WHEN length(r.status) > 50 THEN ['too_long', 'status', r.status]
            WHEN length(productcode) > 50 THEN ['too_long', 'productcode', productcode]
            WHEN length(productline) > 100 THEN ['too_long', 'productline', productline]
            WHEN length(customername) > 255 THEN ['too_long', 'customername', customername]
            WHEN length(r.country) > 100 THEN ['too_long', 'country', r.country]
            WHEN length(dealsize) > 20 THEN ['too_long', 'dealsize', dealsize]
       END AS fault
FROM extract_rows AS r
JOIN ${parse_mixed_dates} USING (row_id)
JOIN ${coerce_numeric} USING (row_id)
JOIN ${fill_defaults} AS t USING (row_id)
