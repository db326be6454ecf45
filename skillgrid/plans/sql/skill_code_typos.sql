-- Pairs of codes one added, removed, replaced or swapped character apart: i characters are alike before it.
WITH codes AS (
  SELECT code, COUNT(*) AS n
  FROM (SELECT skill_type_cd AS code FROM skill_group_mapping UNION ALL SELECT skill_cd FROM demand_stream_supply_skill)
  WHERE code <> '' GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, a.n AS rows_a, b.n AS rows_b
FROM codes a JOIN codes b ON a.code < b.code AND abs(length(a.code) - length(b.code)) <= 1
WHERE len(list_filter(range(0, greatest(length(a.code), length(b.code))), lambda i:
  substr(a.code, 1, i) = substr(b.code, 1, i) AND (
    substr(a.code, i + 2) = substr(b.code, i + 2)
    OR substr(a.code, i + 2) = substr(b.code, i + 1)
    OR substr(a.code, i + 1) = substr(b.code, i + 2)
    OR (length(a.code) = length(b.code) AND substr(a.code, i + 3) = substr(b.code, i + 3)
        AND substr(a.code, i + 1, 1) = substr(b.code, i + 2, 1)
        AND substr(a.code, i + 2, 1) = substr(b.code, i + 1, 1))))) > 0
