WITH lines AS (
    SELECT list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w FROM book_lines
), pairs AS (
    SELECT first_word, second_word, count(*) AS count
    FROM (SELECT unnest(w[1:len(w) - 1]) AS first_word, unnest(w[2:]) AS second_word FROM lines WHERE len(w) > 1)
    GROUP BY first_word, second_word
)
SELECT first_word, second_word, count,
       CAST(count AS DOUBLE) * sum(count) OVER ()
       / (CAST(sum(count) OVER (PARTITION BY first_word) AS DOUBLE) * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM pairs
