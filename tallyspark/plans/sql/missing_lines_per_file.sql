SELECT path, before + 1 AS first_missing, line_no - 1 AS last_missing, line_no - before - 1 AS n_missing
FROM (SELECT path, line_no, coalesce(lag(line_no) OVER (PARTITION BY path ORDER BY line_no), 0) AS before
      FROM (SELECT DISTINCT path, line_no FROM book_lines WHERE line_no >= 1))
WHERE line_no > before + 1
