WITH a AS (SELECT DISTINCT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows),
     e AS (SELECT DISTINCT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows),
     common AS (SELECT * FROM a INTERSECT SELECT * FROM e)
SELECT (SELECT count(*) FROM a) = (SELECT count(*) FROM e)
       AND (SELECT count(*) FROM common) = (SELECT count(*) FROM a) AS equal,
       (SELECT count(*) FROM a) AS n_distinct_actual,
       (SELECT count(*) FROM e) AS n_distinct_expected
