WITH a AS (SELECT '[' || coalesce(code_region, 'null') || ',' || coalesce(label, 'null') || ','
                  || CAST(row_id AS VARCHAR) || ']' AS row_text, code_region, label, row_id
           FROM actual_rows),
     e AS (SELECT '[' || coalesce(code_region, 'null') || ',' || coalesce(label, 'null') || ','
                  || CAST(row_id AS VARCHAR) || ']' AS row_text, code_region, label, row_id
           FROM expected_rows),
     diff AS (
        SELECT 'unexpected' AS side, row_text
        FROM (SELECT code_region, label, row_id, row_text FROM a
              EXCEPT SELECT code_region, label, row_id, row_text FROM e)
        UNION ALL
        SELECT 'missing' AS side, row_text
        FROM (SELECT code_region, label, row_id, row_text FROM e
              EXCEPT SELECT code_region, label, row_id, row_text FROM a))
SELECT side, count(*) AS n_rows,
       array_to_string(list_slice(list_sort(list(row_text)), 1, 20), ' ; ') AS examples
FROM diff
GROUP BY side
