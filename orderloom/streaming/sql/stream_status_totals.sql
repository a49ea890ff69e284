SELECT status, count(*) AS total_lines,
       sum(ifnull(quantity, 0))::BIGINT AS total_units,
       sum(ifnull(total_amount, 0))::DECIMAL(20,2) AS total_revenue
FROM ${upsert_corrections}
GROUP BY status
