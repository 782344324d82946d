WITH a AS (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows),
     e AS (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows),
     u AS (SELECT *, row_number() OVER () AS n FROM (SELECT * FROM a EXCEPT SELECT * FROM e)),
     m AS (SELECT *, row_number() OVER () AS n FROM (SELECT * FROM e EXCEPT SELECT * FROM a)),
     compared AS (
        SELECT u.n AS u, m.n AS m, u.row_id AS actual_row_id, m.row_id AS expected_row_id,
               list_filter([CASE WHEN u.amount IS DISTINCT FROM m.amount THEN 'amount' END, CASE WHEN u.code_departement IS DISTINCT FROM m.code_departement THEN 'code_departement' END, CASE WHEN u.code_region IS DISTINCT FROM m.code_region THEN 'code_region' END, CASE WHEN u.label IS DISTINCT FROM m.label THEN 'label' END, CASE WHEN u.measured_on IS DISTINCT FROM m.measured_on THEN 'measured_on' END, CASE WHEN u.population IS DISTINCT FROM m.population THEN 'population' END, CASE WHEN u.ratio IS DISTINCT FROM m.ratio THEN 'ratio' END, CASE WHEN u.tags IS DISTINCT FROM m.tags THEN 'tags' END], lambda x: x IS NOT NULL) AS changed_columns
        FROM u, m),
     alike AS (SELECT *, len(changed_columns) AS n FROM compared WHERE len(changed_columns) <= 2),
     ranked AS (
        SELECT *, rank() OVER (PARTITION BY u ORDER BY n) AS for_u, rank() OVER (PARTITION BY m ORDER BY n) AS for_m,
               count(*) OVER (PARTITION BY u, n) AS ties_u, count(*) OVER (PARTITION BY m, n) AS ties_m
        FROM alike)
SELECT expected_row_id, actual_row_id, changed_columns
FROM ranked
WHERE for_u = 1 AND for_m = 1 AND ties_u = 1 AND ties_m = 1
