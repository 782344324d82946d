WITH a AS (SELECT coalesce(CASE WHEN isnan(amount) THEN 'NaN' ELSE format('{:.2f}', CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)) END, 'null') AS amount,
              coalesce(CAST(code_departement AS VARCHAR), 'null') AS code_departement,
              coalesce(CAST(code_region AS VARCHAR), 'null') AS code_region,
              coalesce(CAST(label AS VARCHAR), 'null') AS label,
              coalesce(CAST(measured_on AS VARCHAR), 'null') AS measured_on,
              coalesce(CAST(population AS VARCHAR), 'null') AS population,
              coalesce(CASE WHEN isnan(ratio) THEN 'NaN' ELSE format('{:.2f}', CAST(round(CAST(CAST(CAST(ratio AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)) END, 'null') AS ratio,
              coalesce(CAST(row_id AS VARCHAR), 'null') AS row_id,
              coalesce('[' || array_to_string(list_transform(tags, lambda t: coalesce(t, 'null')), ',') || ']', 'null') AS tags,
              tags AS tags_exact, label IS NULL AS no_label
       FROM actual_rows),
     e AS (SELECT coalesce(CASE WHEN isnan(amount) THEN 'NaN' ELSE format('{:.2f}', CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)) END, 'null') AS amount,
              coalesce(CAST(code_departement AS VARCHAR), 'null') AS code_departement,
              coalesce(CAST(code_region AS VARCHAR), 'null') AS code_region,
              coalesce(CAST(label AS VARCHAR), 'null') AS label,
              coalesce(CAST(measured_on AS VARCHAR), 'null') AS measured_on,
              coalesce(CAST(population AS VARCHAR), 'null') AS population,
              coalesce(CASE WHEN isnan(ratio) THEN 'NaN' ELSE format('{:.2f}', CAST(round(CAST(CAST(CAST(ratio AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)) END, 'null') AS ratio,
              coalesce(CAST(row_id AS VARCHAR), 'null') AS row_id,
              coalesce('[' || array_to_string(list_transform(tags, lambda t: coalesce(t, 'null')), ',') || ']', 'null') AS tags,
              tags AS tags_exact, label IS NULL AS no_label
       FROM expected_rows),
     diff AS (
        SELECT 'unexpected' AS side, '[' || amount || ',' || code_departement || ',' || code_region || ',' || label || ',' || measured_on || ',' || population || ',' || ratio || ',' || row_id || ',' || tags || ']' AS row_text FROM (SELECT * FROM a EXCEPT SELECT * FROM e)
        UNION ALL
        SELECT 'missing' AS side, '[' || amount || ',' || code_departement || ',' || code_region || ',' || label || ',' || measured_on || ',' || population || ',' || ratio || ',' || row_id || ',' || tags || ']' AS row_text FROM (SELECT * FROM e EXCEPT SELECT * FROM a))
SELECT side, count(*) AS n_rows,
       array_to_string(list_slice(list_sort(list(row_text)), 1, 20), ' ; ') AS examples
FROM diff
GROUP BY side
