-- Share of a file's words times ln(files / files with the word).
WITH counts AS (
  SELECT file_name, word, COUNT(*) AS n
  FROM (SELECT file_name, unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines)
  GROUP BY file_name, word)
SELECT file_name, word,
       n / SUM(n) OVER (PARTITION BY file_name)
         * ln((SELECT COUNT(*) FROM (SELECT DISTINCT file_name FROM text_lines))
              / COUNT(*) OVER (PARTITION BY word)) AS weight
FROM counts
