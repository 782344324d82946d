SELECT n_unexpected, n_missing, n_unexpected + n_missing = 0 AS is_equal
FROM (SELECT count(*) AS n_unexpected
      FROM (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows EXCEPT SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows)),
     (SELECT count(*) AS n_missing
      FROM (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows EXCEPT SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows))
