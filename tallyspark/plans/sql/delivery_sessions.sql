WITH waits AS (
        SELECT *, loaded_at - lag(loaded_at) OVER (PARTITION BY path ORDER BY loaded_at) AS wait FROM book_lines),
     numbered AS (
        SELECT *, count(*) FILTER (wait IS NULL OR wait >= INTERVAL 1 HOUR)
                      OVER (PARTITION BY path ORDER BY loaded_at RANGE UNBOUNDED PRECEDING) AS delivery
        FROM waits)
SELECT path, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines
FROM numbered
GROUP BY path, delivery
