SELECT '[' || coalesce(code_region, 'null') || ',' || coalesce(label, 'null') || ','
       || CAST(row_id AS VARCHAR) || ']' AS row_text
FROM actual_rows
