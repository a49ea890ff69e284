SELECT row_id, file_name, reject_reason, failed_column, raw_value,
       if(reject_reason = 'duplicate', first_row_id, NULL) AS kept_row_id
FROM ${record_outcomes}
WHERE reject_reason IS NOT NULL
