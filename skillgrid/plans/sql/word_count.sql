-- Occurrences of each maximal run of Unicode letters over all lines.
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines)
GROUP BY word
