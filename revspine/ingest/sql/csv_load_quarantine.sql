SELECT line_id, file_name, line_no, if(is_whole, 'value', 'structure') AS reason,
       if(is_whole, invalid_column, NULL) AS column_name
FROM csv_records
WHERE NOT is_whole OR invalid_column IS NOT NULL
