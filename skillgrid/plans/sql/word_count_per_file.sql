-- Occurrences of each word within each file.
SELECT file_name, word, COUNT(*) AS count
FROM (SELECT file_name, unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines)
GROUP BY file_name, word
