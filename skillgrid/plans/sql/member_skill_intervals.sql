-- Maximal runs of consecutive days a member currently holds a code.
WITH d AS (
  SELECT DISTINCT team_member_id, skill_cd, effective_dt FROM demand_stream_supply_skill
  WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
    AND team_member_id IS NOT NULL AND effective_dt IS NOT NULL AND skill_cd <> ''),
g AS (
  SELECT *, effective_dt - CAST(row_number() OVER (PARTITION BY team_member_id, skill_cd ORDER BY effective_dt) AS INTEGER) AS island
  FROM d)
SELECT team_member_id, skill_cd, MIN(effective_dt) AS from_dt, MAX(effective_dt) AS to_dt,
       CAST(COUNT(*) AS INTEGER) AS days
FROM g GROUP BY team_member_id, skill_cd, island
