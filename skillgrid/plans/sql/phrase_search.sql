-- Lines with the first three words of one of the ten first lines at most ten words apart.
WITH line AS (
  SELECT DISTINCT line_id, regexp_extract_all(value, '\p{L}+') AS ws FROM text_lines WHERE value IS NOT NULL),
phrase AS (
  SELECT DISTINCT ws[1:3] AS words FROM (SELECT * FROM line WHERE len(ws) >= 3 ORDER BY line_id, ws[1:3] LIMIT 10)),
candidate AS (SELECT * FROM line JOIN phrase ON list_has_all(ws, words)),
stretch AS (
  SELECT line_id, words, n, ws[s:s + n - 1] AS part
  FROM (SELECT line_id, ws, words, n, unnest(range(1, len(ws) - n + 2)) AS s
        FROM candidate, range(3, 11) sizes(n)))
SELECT array_to_string(words, ' ') AS phrase, line_id, CAST(min(n) AS INTEGER) AS span,
       COUNT(*) FILTER (WHERE part = words) AS exact_hits
FROM stretch
WHERE len(list_filter(words, lambda w: len(list_filter(part, lambda p: p = w)) < len(list_filter(words, lambda v: v = w)))) = 0
GROUP BY line_id, words
