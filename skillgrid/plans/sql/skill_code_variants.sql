-- Stored codes that agree after NFC, trimming and lower-casing.
WITH codes AS (
  SELECT skill_type_cd AS code, 'mapping' AS source, COUNT(*) AS rows FROM skill_group_mapping
  WHERE skill_type_cd IS NOT NULL GROUP BY skill_type_cd
  UNION ALL
  SELECT skill_cd, 'skill', COUNT(*) FROM demand_stream_supply_skill
  WHERE skill_cd IS NOT NULL GROUP BY skill_cd),
canon AS (SELECT lower(trim(nfc_normalize(code))) AS canonical, * FROM codes)
SELECT canonical, code, source, rows FROM canon
WHERE canonical <> ''
  AND canonical IN (SELECT canonical FROM canon GROUP BY canonical HAVING COUNT(DISTINCT code) >= 2)
