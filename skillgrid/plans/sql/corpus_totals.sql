-- One-row size summary of the corpus.
SELECT COUNT(DISTINCT file_name) AS files,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE value = '') AS empty_lines,
       COUNT(*) FILTER (WHERE len(regexp_extract_all(value, '\p{L}+')) = 0) AS lines_without_words,
       SUM(len(regexp_extract_all(value, '\p{L}+'))) AS words,
       (SELECT COUNT(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(value, '\p{L}+')) AS w FROM text_lines)) AS distinct_words
FROM text_lines
