SELECT code_region,
       avg(CASE WHEN regexp_full_match(code_departement, '[0-9]+')
                THEN CAST(code_departement AS DOUBLE) END) AS avg_dep,
       nom_region
FROM departements
GROUP BY code_region, nom_region
