SELECT path, word, count(*) AS count
FROM (SELECT path, unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word FROM book_lines)
WHERE word <> ''
GROUP BY path, word
