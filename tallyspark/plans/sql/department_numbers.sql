SELECT code_departement, nom_departement, code_region, nom_region,
       CASE WHEN regexp_full_match(code_departement, '[0-9]+')
            THEN CAST(code_departement AS DOUBLE) END AS num_dep
FROM departements
