WITH lines AS (
    SELECT path, value,
           list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w
    FROM book_lines
),
per_file AS (
    SELECT path, count(*) AS n_lines,
           count(*) FILTER (WHERE len(w) = 0) AS n_blank,
           sum(len(w)) AS n_words,
           sum(length(value)) AS n_chars
    FROM lines GROUP BY path
),
distinct_words AS (
    SELECT path, count(DISTINCT word) AS n_distinct_words
    FROM (SELECT path, unnest(w) AS word FROM lines)
    GROUP BY path
)
SELECT p.path, p.n_lines, p.n_blank, p.n_words,
       coalesce(d.n_distinct_words, 0) AS n_distinct_words, p.n_chars
FROM per_file p LEFT JOIN distinct_words d ON p.path = d.path
