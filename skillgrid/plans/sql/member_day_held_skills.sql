-- Sorted distinct usable codes per member-day supplied to an active stream.
WITH active AS (
  SELECT DISTINCT demand_stream_id FROM skill_group_stream
  WHERE demand_stream_id IS NOT NULL
    AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts),
supplied AS (
  SELECT DISTINCT team_member_id, effective_dt FROM demand_stream_supply
  WHERE team_member_id IS NOT NULL
    AND CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
    AND effective_dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-24'
    AND demand_stream_id IN (SELECT demand_stream_id FROM active)),
held AS (
  SELECT team_member_id, effective_dt, list_sort(list(DISTINCT skill_cd)) AS skills
  FROM demand_stream_supply_skill
  WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31' AND skill_cd <> ''
  GROUP BY team_member_id, effective_dt)
SELECT s.team_member_id, s.effective_dt, coalesce(h.skills, []::VARCHAR[]) AS skills
FROM supplied s LEFT JOIN held h
  ON h.team_member_id = s.team_member_id AND h.effective_dt = s.effective_dt
