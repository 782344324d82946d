SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags, n_actual, n_expected
FROM (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags,
             count(*) FILTER (WHERE s = 1) AS n_actual,
             count(*) FILTER (WHERE s = 2) AS n_expected
      FROM (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags, 1 AS s FROM actual_rows UNION ALL SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags, 2 AS s FROM expected_rows)
      GROUP BY ALL)
WHERE n_actual <> n_expected
