WITH counts AS (
    SELECT word, count(*) AS count
    FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word FROM book_lines)
    WHERE word <> ''
    GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts
ORDER BY count DESC, word
LIMIT 20
