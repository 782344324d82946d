WITH repaired AS (
    SELECT CASE WHEN regexp_full_match(trim(code_region, ' '), '[0-9]+') AND length(trim(code_region, ' ')) < 2
                THEN lpad(trim(code_region, ' '), 2, '0') ELSE trim(code_region, ' ') END AS cr,
           regexp_replace(trim(nom_region, ' '), ' +', ' ', 'g') AS nr,
           trim(translate(code_departement, '０１２３４５６７８９', '0123456789'), ' ') AS cd,
           code_departement, code_region, nom_region
    FROM departements
),
numbered AS (
    SELECT *, CASE WHEN regexp_full_match(cd, '[0-9]+') THEN CAST(cd AS DOUBLE) END AS num_dep,
           (cd IS DISTINCT FROM code_departement OR cr IS DISTINCT FROM code_region
            OR nr IS DISTINCT FROM nom_region) AS changed
    FROM repaired
),
names AS (
    SELECT cr, nr FROM (
        SELECT cr, nr, row_number() OVER (PARTITION BY cr ORDER BY count(*) DESC, nr) AS rk
        FROM numbered WHERE nr IS NOT NULL GROUP BY cr, nr)
    WHERE rk = 1
)
SELECT n.cr AS code_region, any_value(names.nr) AS nom_region, avg(num_dep) AS avg_dep,
       count(*) AS n_rows, count(*) FILTER (WHERE changed) AS n_normalised
FROM numbered n LEFT JOIN names ON n.cr IS NOT DISTINCT FROM names.cr
GROUP BY n.cr
