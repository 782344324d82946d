SELECT word, count(*) AS count, max(day) AS last_day
FROM (SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day,
             unnest(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+')) AS word
      FROM book_lines)
WHERE word <> ''
GROUP BY word
