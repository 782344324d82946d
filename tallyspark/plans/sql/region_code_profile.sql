WITH numbered AS (
    SELECT *, CASE WHEN regexp_full_match(code_departement, '[0-9]+')
                   THEN CAST(code_departement AS DOUBLE) END AS num_dep
    FROM departements
)
SELECT code_region, nom_region,
       count(*) AS n_rows,
       count(num_dep) AS n_numeric,
       count(*) - count(num_dep) AS n_other,
       count(DISTINCT code_departement) AS n_codes,
       min(num_dep) AS min_dep,
       max(num_dep) AS max_dep
FROM numbered
GROUP BY code_region, nom_region
