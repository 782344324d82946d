SELECT row_id, code_departement, code_region, label, population,
       CASE WHEN isnan(amount) THEN amount
            ELSE CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) END AS amount,
       CASE WHEN isnan(ratio) THEN ratio
            ELSE CAST(round(CAST(CAST(CAST(ratio AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS FLOAT) END AS ratio,
       measured_on, tags
FROM expected_rows
