WITH a AS (SELECT DISTINCT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows),
     e AS (SELECT DISTINCT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows),
     ca AS (SELECT row_id FROM a GROUP BY row_id HAVING count(*) = 1),
     ce AS (SELECT row_id FROM e GROUP BY row_id HAVING count(*) = 1),
     pairs AS (SELECT a.*, e AS other FROM ca JOIN ce ON ca.row_id = ce.row_id
               JOIN a ON a.row_id = ca.row_id JOIN e ON e.row_id = ca.row_id)
SELECT 'amount' AS column_name, count(*) FILTER (WHERE amount IS DISTINCT FROM other.amount) AS n_mismatched, count(*) AS n_matched FROM pairs
UNION ALL
SELECT 'code_departement' AS column_name, count(*) FILTER (WHERE code_departement IS DISTINCT FROM other.code_departement) AS n_mismatched, count(*) AS n_matched FROM pairs
UNION ALL
SELECT 'code_region' AS column_name, count(*) FILTER (WHERE code_region IS DISTINCT FROM other.code_region) AS n_mismatched, count(*) AS n_matched FROM pairs
UNION ALL
SELECT 'label' AS column_name, count(*) FILTER (WHERE label IS DISTINCT FROM other.label) AS n_mismatched, count(*) AS n_matched FROM pairs
UNION ALL
SELECT 'measured_on' AS column_name, count(*) FILTER (WHERE measured_on IS DISTINCT FROM other.measured_on) AS n_mismatched, count(*) AS n_matched FROM pairs
UNION ALL
SELECT 'population' AS column_name, count(*) FILTER (WHERE population IS DISTINCT FROM other.population) AS n_mismatched, count(*) AS n_matched FROM pairs
UNION ALL
SELECT 'ratio' AS column_name, count(*) FILTER (WHERE ratio IS DISTINCT FROM other.ratio) AS n_mismatched, count(*) AS n_matched FROM pairs
UNION ALL
SELECT 'tags' AS column_name, count(*) FILTER (WHERE tags IS DISTINCT FROM other.tags) AS n_mismatched, count(*) AS n_matched FROM pairs
