WITH a AS (SELECT DISTINCT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows),
     e AS (SELECT DISTINCT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows),
     ca AS (SELECT row_id, count(*) AS n FROM a GROUP BY row_id),
     ce AS (SELECT row_id, count(*) AS n FROM e GROUP BY row_id),
     ids AS (SELECT row_id FROM ca UNION SELECT row_id FROM ce),
     k AS (
        SELECT ids.row_id,
               CASE WHEN coalesce(ca.n, 0) >= 2 OR coalesce(ce.n, 0) >= 2 THEN 'ambiguous'
                    WHEN ce.n IS NULL THEN 'added'
                    WHEN ca.n IS NULL THEN 'missing'
                    ELSE 'changed' END AS status,
               list_filter([CASE WHEN a.amount IS DISTINCT FROM e.amount THEN 'amount' END, CASE WHEN a.code_departement IS DISTINCT FROM e.code_departement THEN 'code_departement' END, CASE WHEN a.code_region IS DISTINCT FROM e.code_region THEN 'code_region' END, CASE WHEN a.label IS DISTINCT FROM e.label THEN 'label' END, CASE WHEN a.measured_on IS DISTINCT FROM e.measured_on THEN 'measured_on' END, CASE WHEN a.population IS DISTINCT FROM e.population THEN 'population' END, CASE WHEN a.ratio IS DISTINCT FROM e.ratio THEN 'ratio' END, CASE WHEN a.tags IS DISTINCT FROM e.tags THEN 'tags' END], lambda x: x IS NOT NULL) AS diffs
        FROM ids
        LEFT JOIN ca ON ca.row_id = ids.row_id
        LEFT JOIN ce ON ce.row_id = ids.row_id
        LEFT JOIN a ON ca.n = 1 AND a.row_id = ids.row_id
        LEFT JOIN e ON ce.n = 1 AND e.row_id = ids.row_id)
SELECT row_id, status, CASE WHEN status = 'changed' THEN diffs END AS changed_columns
FROM k
WHERE status <> 'changed' OR len(diffs) > 0
