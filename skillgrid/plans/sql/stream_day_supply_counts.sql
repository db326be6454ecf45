-- Per active stream and horizon day: supplied members and those holding a usable skill.
WITH active AS (
  SELECT DISTINCT demand_stream_id FROM skill_group_stream
  WHERE demand_stream_id IS NOT NULL
    AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts),
days AS (
  SELECT CAST(d AS DATE) AS effective_dt
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-25', INTERVAL 1 DAY) r(d)),
sup AS (
  SELECT DISTINCT demand_stream_id, team_member_id, effective_dt FROM demand_stream_supply
  WHERE team_member_id IS NOT NULL AND CAST(effective_end_ts AS DATE) = DATE '9999-12-31'),
skilled AS (
  SELECT DISTINCT team_member_id, effective_dt FROM demand_stream_supply_skill
  WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31' AND skill_cd <> '')
SELECT a.demand_stream_id, d.effective_dt,
       COUNT(s.team_member_id) AS members,
       COUNT(k.team_member_id) AS members_with_skills
FROM active a CROSS JOIN days d
LEFT JOIN sup s ON s.demand_stream_id = a.demand_stream_id AND s.effective_dt = d.effective_dt
LEFT JOIN skilled k ON k.team_member_id = s.team_member_id AND k.effective_dt = s.effective_dt
GROUP BY a.demand_stream_id, d.effective_dt
