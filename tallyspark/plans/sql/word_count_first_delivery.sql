WITH first AS (
    SELECT value FROM book_lines
    QUALIFY row_number() OVER (PARTITION BY path, line_no ORDER BY loaded_at, line_id) = 1
)
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word FROM first)
WHERE word <> ''
GROUP BY word
