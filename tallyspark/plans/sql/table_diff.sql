SELECT 'unexpected' AS side, *
FROM (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows EXCEPT SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows)
UNION ALL
SELECT 'missing' AS side, *
FROM (SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows EXCEPT SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM actual_rows)
