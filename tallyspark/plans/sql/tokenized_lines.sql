SELECT line_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT line_id, list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w
      FROM book_lines)
