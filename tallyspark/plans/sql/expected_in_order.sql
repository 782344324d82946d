SELECT row_number() OVER (ORDER BY amount NULLS FIRST, code_departement NULLS FIRST, code_region NULLS FIRST, label NULLS FIRST, measured_on NULLS FIRST, population NULLS FIRST, ratio NULLS FIRST, row_id NULLS FIRST, tags NULLS FIRST) AS position, amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags
FROM expected_rows
