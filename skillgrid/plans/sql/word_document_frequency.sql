-- Per word: files containing it and total occurrences.
SELECT word, COUNT(DISTINCT file_name) AS files, COUNT(*) AS count
FROM (SELECT file_name, unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines)
GROUP BY word
