-- One row per maximal run of Unicode letters in each line.
SELECT line_id, unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines
