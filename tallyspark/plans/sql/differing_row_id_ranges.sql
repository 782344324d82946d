WITH a AS (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows),
     e AS (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows),
     differing AS (
        SELECT row_id FROM (SELECT * FROM a EXCEPT SELECT * FROM e)
        UNION
        SELECT row_id FROM (SELECT * FROM e EXCEPT SELECT * FROM a)),
     ids AS (SELECT row_id FROM a UNION SELECT row_id FROM e),
     placed AS (
        SELECT row_id, row_id IN (SELECT row_id FROM differing) AS differs, row_number() OVER (ORDER BY row_id) AS place
        FROM ids),
     runs AS (SELECT row_id, place - row_number() OVER (ORDER BY row_id) AS run FROM placed WHERE differs)
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS n_row_ids
FROM runs
GROUP BY run
