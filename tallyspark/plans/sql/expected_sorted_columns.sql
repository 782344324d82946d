SELECT amount, code_departement, code_region, label, measured_on, population, ratio, row_id, tags FROM expected_rows
