-- Non-empty pieces of each line split at runs of non-letters.
SELECT line_id, unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines
