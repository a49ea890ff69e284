WITH forms(priority, pattern, y, m, d) AS (
    VALUES (1, '(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?', 3, 1, 2),
           (2, '(\d{4})-(\d\d?)-(\d\d?)(?: (\d\d?):(\d\d):(\d\d))?', 1, 2, 3),
           (3, '(\d{4})-(\d\d)-(\d\d)T(?s:.*)()()()', 1, 2, 3),
           (4, '(\d{4})(\d\d)(\d\d)()()()', 1, 2, 3),
           (5, '(\d{4})/(\d\d?)/(\d\d?)()()()', 1, 2, 3),
           (6, '(\d\d?)/(\d\d?)/(\d\d)()()()', 3, 1, 2),
           (7, '([A-Za-z]{3}) (\d\d?), (\d{4})()()()', 3, 1, 2),
           (8, '(\d\d?)/(\d\d?)/(\d{4})()()()', 3, 2, 1)
),
readings AS (
    SELECT orderdate, priority,
           string_split(
               regexp_replace(trim(orderdate, ' '), '^' || pattern || '$', '\1|\2|\3|0\4|0\5|0\6'),
               '|') AS parts,
           parts[y]::INT + if(priority = 6, 2000, 0) AS year_no,
           coalesce(
               try_cast(parts[m] AS INT),
               list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun',
                              'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], lower(parts[m]))
           ) AS month_no,
           try(make_date(year_no, month_no, parts[d]::INT)) AS found
    FROM (SELECT DISTINCT orderdate FROM extract_rows)
    JOIN forms ON regexp_full_match(trim(orderdate, ' '), pattern)
),
dates AS (
    SELECT orderdate, arg_min(found, priority) AS order_date
    FROM readings
    WHERE found IS NOT NULL AND year_no BETWEEN 1678 AND 2261
      AND try_cast(parts[4] AS INT) < 24
      AND try_cast(parts[5] AS INT) < 60
      AND try_cast(parts[6] AS INT) < 60
    GROUP BY orderdate
)
SELECT row_id, order_date
FROM extract_rows LEFT JOIN dates USING (orderdate)
