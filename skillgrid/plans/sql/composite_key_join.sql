-- Supply rows joined to skill rows on member and day.
SELECT s.demand_stream_id, s.team_member_id, s.effective_dt, k.skill_cd,
       s.effective_end_ts AS supply_end_ts, k.effective_end_ts AS skill_end_ts
FROM demand_stream_supply s JOIN demand_stream_supply_skill k
  ON k.team_member_id = s.team_member_id AND k.effective_dt = s.effective_dt
