SELECT stage_id, batch_id, column_name FROM ${staged_checks} WHERE broken AND rule = 'not_null'
