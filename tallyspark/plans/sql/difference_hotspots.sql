WITH missing AS (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows EXCEPT SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows),
     rows AS (
        SELECT row_id, code_region, date_trunc('month', measured_on)::DATE AS month,
               CASE WHEN len(tags) > 0 THEN tags ELSE [NULL] END AS tags, row_id IN (SELECT row_id FROM missing) AS differs
        FROM expected_rows),
     by_tag AS (SELECT DISTINCT row_id, code_region, month, unnest(tags) AS tag, differs FROM rows),
     groups AS (
        SELECT grouping(code_region, month) AS g, false AS tagged, code_region, month, NULL AS tag, count(*) AS n_rows, count(*) FILTER (differs) AS n_differing
        FROM rows GROUP BY CUBE (code_region, month)
        UNION ALL
        SELECT grouping(code_region, month), true, code_region, month, tag, count(*), count(*) FILTER (differs)
        FROM by_tag GROUP BY tag, CUBE (code_region, month))
SELECT concat_ws(',', CASE WHEN g & 2 = 0 THEN 'code_region' END, CASE WHEN g & 1 = 0 THEN 'month' END, CASE WHEN tagged THEN 'tag' END) AS grouped_by,
       code_region, month, tag, n_rows, n_differing,
       (n_differing / n_rows) / nullif((SELECT count(*) FILTER (differs) / count(*) FROM rows), 0) AS lift
FROM groups
