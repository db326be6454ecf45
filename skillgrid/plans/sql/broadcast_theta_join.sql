-- Requirement x profile pairs where every required code is among the profile's codes.
WITH active AS (
  SELECT DISTINCT demand_stream_id FROM skill_group_stream
  WHERE demand_stream_id IS NOT NULL
    AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts),
greq AS (
  SELECT skill_group_id, string_agg(skill_type_cd, '|' ORDER BY skill_type_cd) AS skills
  FROM skill_group_mapping
  WHERE effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts
  GROUP BY skill_group_id),
req AS (
  SELECT l.demand_stream_id, l.skill_group_id, l.skill_group_stream_id, r.skills
  FROM skill_group_stream l JOIN greq r ON r.skill_group_id = l.skill_group_id
  WHERE l.demand_stream_id IS NOT NULL
    AND l.effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= l.effective_end_ts
    AND r.skills IS NOT NULL),
prof AS (
  SELECT s.demand_stream_id, s.team_member_id, s.effective_dt,
         string_agg(k.skill_cd, '|' ORDER BY k.skill_cd) AS skills
  FROM demand_stream_supply s JOIN demand_stream_supply_skill k
    ON k.team_member_id = s.team_member_id AND k.effective_dt = s.effective_dt
  WHERE CAST(s.effective_end_ts AS DATE) = DATE '9999-12-31'
    AND CAST(k.effective_end_ts AS DATE) = DATE '9999-12-31'
    AND s.effective_dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-24'
    AND s.demand_stream_id IN (SELECT demand_stream_id FROM active)
  GROUP BY s.demand_stream_id, s.team_member_id, s.effective_dt),
need AS (SELECT skill_group_stream_id, list_distinct(list_filter(string_split(skills, '|'), lambda x: x <> '')) AS codes FROM req),
have AS (SELECT demand_stream_id, team_member_id, effective_dt,
                list_distinct(list_filter(string_split(skills, '|'), lambda x: x <> '')) AS codes
         FROM prof WHERE skills IS NOT NULL)
SELECT r.demand_stream_id, r.skill_group_id, r.skill_group_stream_id, r.skills,
       h.team_member_id, h.effective_dt
FROM req r JOIN need n ON n.skill_group_stream_id = r.skill_group_stream_id
JOIN have h ON len(n.codes) > 0 AND list_has_all(h.codes, n.codes)
