SELECT file_name,
       len(missing) = 0 AS loadable,
       ifnull(array_to_string(missing, ','), '') AS missing_columns,
       count(*) FILTER (is_record) AS records,
       if(loadable, count(*) FILTER (is_record AND malformed), NULL) AS malformed_records,
       if(loadable, count(*) FILTER (is_record AND NOT malformed AND len(fields) < len(header)),
          NULL) AS short_records
FROM ${csv_fields}
GROUP BY file_name, missing
