SELECT code_departement,
       count(*) AS n_rows,
       count(DISTINCT row(nom_departement, code_region, nom_region)) AS n_versions,
       count(DISTINCT row(nom_departement, code_region, nom_region)) > 1 AS conflicting
FROM departements
WHERE code_departement IS NOT NULL
GROUP BY code_departement
HAVING count(*) >= 2
