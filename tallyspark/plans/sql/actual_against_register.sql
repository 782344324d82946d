WITH register AS (
    SELECT DISTINCT ltrim(nullif(code_departement, ''), '0') AS department, ltrim(nullif(code_region, ''), '0') AS region
    FROM departements
), coded AS (
    SELECT *, ltrim(nullif(code_departement, ''), '0') AS department, ltrim(nullif(code_region, ''), '0') AS region
    FROM actual_rows
)
SELECT row_id, code_departement, code_region,
       CASE WHEN department IS NULL OR department NOT IN (SELECT department FROM register WHERE department IS NOT NULL)
            THEN 'unknown_department'
            WHEN EXISTS (SELECT 1 FROM register r WHERE r.department = coded.department AND r.region = coded.region)
            THEN 'ok' ELSE 'other_region' END AS status
FROM coded
