WITH rows AS (
        SELECT regexp_replace(nullif(trim(regexp_replace(translate(code_departement, '０１２３４５６７８９', '0123456789'), '[ \t\n\x0B\f\r]+', ' ', 'g')), ''), '^([0-9])$', '0\1') AS code_departement,
               nullif(trim(regexp_replace(translate(nom_departement, '０１２３４５６７８９', '0123456789'), '[ \t\n\x0B\f\r]+', ' ', 'g')), '') AS nom_departement,
               regexp_replace(nullif(trim(regexp_replace(translate(code_region, '０１２３４５６７８９', '0123456789'), '[ \t\n\x0B\f\r]+', ' ', 'g')), ''), '^([0-9])$', '0\1') AS code_region,
               nullif(trim(regexp_replace(translate(nom_region, '０１２３４５６７８９', '0123456789'), '[ \t\n\x0B\f\r]+', ' ', 'g')), '') AS nom_region
        FROM departements),
     names AS (
        SELECT code_departement, first(nom_departement ORDER BY n DESC, nom_departement) AS nom_departement
        FROM (SELECT code_departement, nom_departement, count(*) AS n FROM rows WHERE code_departement IS NOT NULL AND nom_departement IS NOT NULL GROUP BY ALL)
        GROUP BY code_departement),
     regions AS (
        SELECT code_departement, first(code_region ORDER BY n DESC, code_region) AS code_region
        FROM (SELECT code_departement, code_region, count(*) AS n FROM rows WHERE code_departement IS NOT NULL AND code_region IS NOT NULL GROUP BY ALL)
        GROUP BY code_departement),
     region_names AS (
        SELECT code_region, first(nom_region ORDER BY n DESC, nom_region) AS nom_region
        FROM (SELECT code_region, nom_region, count(*) AS n FROM rows WHERE code_region IS NOT NULL AND nom_region IS NOT NULL GROUP BY ALL)
        GROUP BY code_region)
SELECT d.code_departement, names.nom_departement, regions.code_region, region_names.nom_region, d.n_rows
FROM (SELECT code_departement, count(*) AS n_rows FROM rows WHERE code_departement IS NOT NULL GROUP BY ALL) d
LEFT JOIN names USING (code_departement)
LEFT JOIN regions USING (code_departement)
LEFT JOIN region_names ON region_names.code_region = regions.code_region
