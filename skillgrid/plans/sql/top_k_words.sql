-- The 100 most frequent words, ties broken by the word.
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, COUNT(*) AS count
      FROM (SELECT unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines)
      GROUP BY word)
ORDER BY count DESC, word
LIMIT 100
