-- Global-scope matches with links, requirements and active streams tested on
-- each horizon day d at t(d) = d 12:00:00.
WITH days AS (
  SELECT CAST(d AS DATE) AS effective_dt, d + INTERVAL 12 HOUR AS t
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-25', INTERVAL 1 DAY) r(d)),
link AS (
  SELECT d.effective_dt, l.skill_group_stream_id, l.demand_stream_id, l.skill_group_id
  FROM skill_group_stream l JOIN days d
    ON l.effective_start_ts <= d.t AND d.t <= l.effective_end_ts
  WHERE l.demand_stream_id IS NOT NULL),
need AS (
  SELECT DISTINCT d.effective_dt, m.skill_group_id, m.skill_type_cd AS code
  FROM skill_group_mapping m JOIN days d
    ON m.effective_start_ts <= d.t AND d.t <= m.effective_end_ts
  WHERE m.skill_type_cd <> ''),
need_size AS (SELECT effective_dt, skill_group_id, COUNT(*) AS n FROM need GROUP BY 1, 2),
supplied AS (
  SELECT DISTINCT s.team_member_id, s.effective_dt FROM demand_stream_supply s
  WHERE s.team_member_id IS NOT NULL
    AND CAST(s.effective_end_ts AS DATE) = DATE '9999-12-31'
    AND s.effective_dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-24'
    AND EXISTS (SELECT 1 FROM link l
                WHERE l.demand_stream_id = s.demand_stream_id AND l.effective_dt = s.effective_dt)),
held AS (
  SELECT DISTINCT k.team_member_id, k.effective_dt, k.skill_cd AS code
  FROM demand_stream_supply_skill k
  JOIN supplied s ON s.team_member_id = k.team_member_id AND s.effective_dt = k.effective_dt
  WHERE CAST(k.effective_end_ts AS DATE) = DATE '9999-12-31' AND k.skill_cd <> ''),
grp AS (
  SELECT h.team_member_id, h.effective_dt, r.skill_group_id
  FROM held h
  JOIN need r ON r.code = h.code AND r.effective_dt = h.effective_dt
  JOIN need_size z ON z.skill_group_id = r.skill_group_id AND z.effective_dt = r.effective_dt
  GROUP BY h.team_member_id, h.effective_dt, r.skill_group_id, z.n
  HAVING COUNT(*) = z.n)
SELECT g.effective_dt, g.team_member_id, l.demand_stream_id, l.skill_group_stream_id, l.skill_group_id
FROM grp g JOIN link l ON l.skill_group_id = g.skill_group_id AND l.effective_dt = g.effective_dt
