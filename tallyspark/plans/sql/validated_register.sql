SELECT code_departement, nom_departement, code_region, nom_region,
       reason IS NULL AS valid, reason
FROM (SELECT *,
             CASE WHEN NOT coalesce(regexp_full_match(code_departement, '[0-9]+[A-Za-z]?'), false)
                      THEN 'code_departement'
                  WHEN NOT coalesce(regexp_full_match(code_region, '[0-9]+'), false)
                      THEN 'code_region'
                  WHEN nom_region IS NULL OR nom_region = '' THEN 'nom_region'
             END AS reason
      FROM departements)
