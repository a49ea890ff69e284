WITH RECURSIVE names AS (
    SELECT customer_name, count(*) AS name_lines, sum(ifnull(total_amount, 0)) AS revenue,
           trim(regexp_replace(lower(customer_name), ' +', ' ', 'g'), ' ') AS folded
    FROM raw_sales
    WHERE customer_name <> 'Unknown Customer' AND folded <> ''
    GROUP BY customer_name
),
deletions AS (
    SELECT folded, place, left(folded, place - 1) || substr(folded, place + 1) AS rest
    FROM (SELECT DISTINCT folded, unnest(generate_series(1, length(folded))) AS place FROM names)
),
links(a, b) AS (
    SELECT x.folded, y.folded FROM deletions AS x JOIN deletions AS y USING (place, rest)
    UNION SELECT folded, rest FROM deletions WHERE rest IN (SELECT folded FROM names)
    UNION SELECT rest, folded FROM deletions WHERE rest IN (SELECT folded FROM names)
),
reach(folded, other) AS (
    SELECT folded, folded FROM names
    UNION SELECT folded, b FROM reach JOIN links ON other = a
)
SELECT customer_name, name_lines,
       first(customer_name) OVER (kin ORDER BY name_lines DESC, customer_name) AS canonical_name,
       count(*) OVER kin AS cluster_size,
       (sum(revenue) OVER kin)::DECIMAL(20,2) AS cluster_revenue
FROM names JOIN (SELECT folded, min(other) AS root FROM reach GROUP BY folded) USING (folded)
WINDOW kin AS (PARTITION BY root)
