WITH names AS (
    SELECT DISTINCT regexp_extract_all(nom_departement, '[\p{L}\p{M}\p{Nd}]+') AS name
    FROM departements WHERE regexp_matches(nom_departement, '[\p{L}\p{M}\p{Nd}]')
), lines AS (
    SELECT line_id, path, regexp_extract_all(value, '[\p{L}\p{M}\p{Nd}]+') AS words FROM book_lines
), stretches AS (
    SELECT line_id, path, words, n, unnest(range(1, len(words) - n + 2)) AS first
    FROM lines, (SELECT DISTINCT len(name) AS n FROM names)
), found AS (
    SELECT line_id, path, name, first, first + n AS after
    FROM stretches JOIN names ON name = words[first:first + n - 1]
)
SELECT array_to_string(name, ' ') AS name, count(*) AS n_mentions, count(DISTINCT path) AS n_books
FROM found AS f
WHERE NOT EXISTS (
    FROM found AS g
    WHERE g.line_id = f.line_id AND g.first <= f.first AND g.after >= f.after AND g.name <> f.name
)
GROUP BY ALL
