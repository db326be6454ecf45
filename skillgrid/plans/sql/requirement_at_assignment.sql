-- Requirement versions in force while each assignment was valid, with the time they share.
SELECT ds_skill_group_assignment_id, a.skill_group_id, skill_type_cd,
       r.effective_start_ts AS requirement_start_ts, r.effective_end_ts AS requirement_end_ts,
       greatest(a.effective_start_ts, r.effective_start_ts) AS from_ts,
       least(a.effective_end_ts, r.effective_end_ts) AS to_ts
FROM ds_skill_group_assignment a
JOIN (SELECT DISTINCT skill_group_id, skill_type_cd, effective_start_ts, effective_end_ts FROM skill_group_mapping
      WHERE effective_end_ts IS NOT NULL AND skill_type_cd <> '') r
  ON a.skill_group_id = r.skill_group_id
 AND a.effective_start_ts <= r.effective_end_ts AND r.effective_start_ts <= a.effective_end_ts
 AND a.effective_start_ts <= a.effective_end_ts AND r.effective_start_ts <= r.effective_end_ts
