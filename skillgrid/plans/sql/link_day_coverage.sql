-- Distinct qualified members per matchable link and horizon day, global and own-stream.
WITH link AS (
  SELECT skill_group_stream_id, demand_stream_id, skill_group_id FROM skill_group_stream
  WHERE demand_stream_id IS NOT NULL
    AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts),
need AS (
  SELECT DISTINCT skill_group_id, skill_type_cd AS code FROM skill_group_mapping
  WHERE skill_type_cd <> ''
    AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts),
need_size AS (SELECT skill_group_id, COUNT(*) AS n FROM need GROUP BY skill_group_id),
supplied AS (
  SELECT DISTINCT team_member_id, effective_dt FROM demand_stream_supply
  WHERE team_member_id IS NOT NULL
    AND CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
    AND effective_dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-24'
    AND demand_stream_id IN (SELECT demand_stream_id FROM link)),
held AS (
  SELECT DISTINCT k.team_member_id, k.effective_dt, k.skill_cd AS code
  FROM demand_stream_supply_skill k
  JOIN supplied s ON s.team_member_id = k.team_member_id AND s.effective_dt = k.effective_dt
  WHERE CAST(k.effective_end_ts AS DATE) = DATE '9999-12-31' AND k.skill_cd <> ''),
grp AS (
  SELECT h.team_member_id, h.effective_dt, r.skill_group_id
  FROM held h
  JOIN need r ON r.code = h.code
  JOIN need_size z ON z.skill_group_id = r.skill_group_id
  GROUP BY h.team_member_id, h.effective_dt, r.skill_group_id, z.n
  HAVING COUNT(*) = z.n),
gm AS (
  SELECT g.effective_dt, g.team_member_id, l.demand_stream_id, l.skill_group_stream_id, l.skill_group_id
  FROM grp g JOIN link l ON l.skill_group_id = g.skill_group_id),
sm AS (
  SELECT * FROM gm
  WHERE EXISTS (
    SELECT 1 FROM demand_stream_supply s
    WHERE s.demand_stream_id = gm.demand_stream_id AND s.team_member_id = gm.team_member_id
      AND s.effective_dt = gm.effective_dt
      AND CAST(s.effective_end_ts AS DATE) = DATE '9999-12-31')),
days AS (
  SELECT CAST(d AS DATE) AS effective_dt
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-25', INTERVAL 1 DAY) r(d)),
grid AS (
  SELECT l.skill_group_stream_id, d.effective_dt, l.demand_stream_id, l.skill_group_id
  FROM link l JOIN need_size z ON z.skill_group_id = l.skill_group_id, days d)
SELECT x.skill_group_stream_id, x.effective_dt, x.demand_stream_id, x.skill_group_id,
       (SELECT COUNT(DISTINCT team_member_id) FROM gm
        WHERE gm.skill_group_stream_id = x.skill_group_stream_id AND gm.effective_dt = x.effective_dt) AS qualified_global,
       (SELECT COUNT(DISTINCT team_member_id) FROM sm
        WHERE sm.skill_group_stream_id = x.skill_group_stream_id AND sm.effective_dt = x.effective_dt) AS qualified_stream
FROM grid x
