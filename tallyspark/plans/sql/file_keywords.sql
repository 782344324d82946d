WITH counts AS (
    SELECT path, word, count(*) AS count
    FROM (SELECT path, unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word FROM book_lines)
    WHERE word <> ''
    GROUP BY path, word
), used AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_books FROM counts
), scored AS (
    SELECT *, round(count * ln((SELECT count(DISTINCT path) FROM book_lines) / n_books), 6) AS score FROM used
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, n_books, score
FROM scored
QUALIFY rank <= 10
