-- Ordered pairs of words up to five apart that occur together more than chance explains.
WITH lines AS (SELECT line_id, regexp_extract_all(value, '\p{L}+') AS ws FROM text_lines WHERE value IS NOT NULL),
words AS (SELECT line_id, ws, unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS place FROM lines),
pairs AS (SELECT word AS first_word, unnest(ws[place + 1:place + 5]) AS second_word FROM words),
counted AS (SELECT first_word, second_word, COUNT(*) AS c FROM pairs GROUP BY ALL),
cells AS (
  SELECT *, SUM(c) OVER (PARTITION BY first_word) AS r, SUM(c) OVER (PARTITION BY second_word) AS s, SUM(c) OVER () AS n
  FROM counted),
scored AS (
  SELECT first_word, second_word, c AS pair_count, CAST(r AS DOUBLE) * s / n AS expected,
         2 * list_sum(list_transform(
           [[c, r, s], [r - c, r, n - s], [s - c, n - r, s], [n - r - s + c, n - r, n - s]],
           lambda x: CASE WHEN x[1] = 0 THEN 0 ELSE x[1] * ln(CAST(x[1] AS DOUBLE) * n / (CAST(x[2] AS DOUBLE) * x[3])) END)) AS score
  FROM cells WHERE c >= 5)
SELECT * FROM scored WHERE pair_count > expected AND score >= 10.83
