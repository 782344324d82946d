SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word FROM book_lines)
WHERE word <> ''
GROUP BY word
