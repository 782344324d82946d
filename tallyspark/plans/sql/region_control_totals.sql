WITH both_sides AS (
    SELECT 'actual' AS side, code_region, population, amount FROM actual_rows
    UNION ALL
    SELECT 'expected', code_region, population, amount FROM expected_rows
)
SELECT code_region,
       count(*) FILTER (side = 'actual') AS n_actual,
       count(*) FILTER (side = 'expected') AS n_expected,
       coalesce(sum(population) FILTER (side = 'actual'), 0) AS population_actual,
       coalesce(sum(population) FILTER (side = 'expected'), 0) AS population_expected,
       coalesce(sum(amount) FILTER (side = 'actual' AND isfinite(amount)), 0) AS amount_actual,
       coalesce(sum(amount) FILTER (side = 'expected' AND isfinite(amount)), 0) AS amount_expected
FROM both_sides
GROUP BY code_region
