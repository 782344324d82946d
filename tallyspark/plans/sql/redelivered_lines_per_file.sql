SELECT path, count(*) AS n_lines,
       count(*) FILTER (WHERE n > 1) AS n_redelivered,
       sum(n - 1) AS n_extra_rows
FROM (SELECT path, line_no, count(*) AS n FROM book_lines GROUP BY path, line_no)
GROUP BY path
HAVING count(*) FILTER (WHERE n > 1) > 0
