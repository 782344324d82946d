SELECT path, count(*) AS n_lines,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(written_at) > 86400000000) AS n_late,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(written_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM book_lines
GROUP BY path
