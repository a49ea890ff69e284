SELECT stage_id, batch_id, column_name, offered_value
FROM ${staged_checks}
WHERE broken AND rule = 'length'
