SELECT * FROM expected_rows
