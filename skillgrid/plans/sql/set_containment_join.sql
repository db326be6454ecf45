-- Groups x member-days (all dates) whose held codes include every required code.
WITH need AS (
  SELECT DISTINCT skill_group_id, skill_type_cd AS code FROM skill_group_mapping
  WHERE skill_type_cd <> ''
    AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts),
need_size AS (SELECT skill_group_id, COUNT(*) AS n FROM need GROUP BY skill_group_id),
held AS (
  SELECT DISTINCT team_member_id, effective_dt, skill_cd AS code
  FROM demand_stream_supply_skill
  WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31' AND skill_cd <> ''
    AND team_member_id IS NOT NULL AND effective_dt IS NOT NULL)
SELECT r.skill_group_id, h.team_member_id, h.effective_dt
FROM held h JOIN need r ON r.code = h.code JOIN need_size z ON z.skill_group_id = r.skill_group_id
GROUP BY r.skill_group_id, h.team_member_id, h.effective_dt, z.n
HAVING COUNT(*) = z.n
