SELECT code_departement, nom_departement, code_region, nom_region,
       avg(CASE WHEN regexp_full_match(code_departement, '[0-9]+')
                THEN CAST(code_departement AS DOUBLE) END)
           OVER (PARTITION BY code_region) AS avg_dep
FROM departements
