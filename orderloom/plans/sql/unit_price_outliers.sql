WITH centred AS (
    SELECT id, product_code, unit_price, count(*) OVER product AS lines,
           median(unit_price::DECIMAL(14,4)) OVER product AS median_price
    FROM raw_sales
    WHERE unit_price IS NOT NULL
    WINDOW product AS (PARTITION BY product_code)
)
SELECT id, product_code, unit_price, median_price,
       (median(abs(unit_price - median_price)) OVER (PARTITION BY product_code))
           ::DECIMAL(14,4) AS median_deviation,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM centred
QUALIFY lines >= 10 AND median_deviation > 0
    AND abs(unit_price - median_price) > 10 * median_deviation
