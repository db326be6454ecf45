-- Packed skill codes of each (stream, member, day) from the supply x skill row join.
WITH active AS (
  SELECT DISTINCT demand_stream_id FROM skill_group_stream
  WHERE demand_stream_id IS NOT NULL
    AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts),
sup AS (
  SELECT * FROM demand_stream_supply
  WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
    AND effective_dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-24'
    AND demand_stream_id IN (SELECT demand_stream_id FROM active)),
skl AS (
  SELECT * FROM demand_stream_supply_skill
  WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31')
SELECT s.demand_stream_id, s.team_member_id, s.effective_dt,
       string_agg(k.skill_cd, '|' ORDER BY k.skill_cd) AS skills
FROM sup s JOIN skl k
  ON k.team_member_id = s.team_member_id AND k.effective_dt = s.effective_dt
GROUP BY s.demand_stream_id, s.team_member_id, s.effective_dt
