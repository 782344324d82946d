WITH a AS (SELECT CASE WHEN isnan(amount) THEN amount ELSE CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS amount, code_departement, code_region, label, measured_on, population, CASE WHEN isnan(ratio) THEN ratio ELSE CAST(round(CAST(CAST(CAST(ratio AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS FLOAT) END AS ratio, row_id, tags FROM actual_rows),
     e AS (SELECT CASE WHEN isnan(amount) THEN amount ELSE CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS amount, code_departement, code_region, label, measured_on, population, CASE WHEN isnan(ratio) THEN ratio ELSE CAST(round(CAST(CAST(CAST(ratio AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS FLOAT) END AS ratio, row_id, tags FROM expected_rows)
SELECT n_unexpected, n_missing, n_unexpected + n_missing = 0 AS is_equal
FROM (SELECT count(*) AS n_unexpected FROM (SELECT * FROM a EXCEPT SELECT * FROM e)),
     (SELECT count(*) AS n_missing FROM (SELECT * FROM e EXCEPT SELECT * FROM a))
