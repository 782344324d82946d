SELECT code_region,
       count(DISTINCT nom_region) AS n_names,
       list_sort(list(DISTINCT nom_region) FILTER (WHERE nom_region IS NOT NULL)) AS names,
       count(*) AS n_rows
FROM departements
WHERE code_region IS NOT NULL
GROUP BY code_region
HAVING count(DISTINCT nom_region) >= 2
