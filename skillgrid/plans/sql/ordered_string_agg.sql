-- Current skill codes of each member-day, sorted and pipe-joined, repeats kept.
SELECT team_member_id, effective_dt, string_agg(skill_cd, '|' ORDER BY skill_cd) AS skills
FROM demand_stream_supply_skill
WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
  AND team_member_id IS NOT NULL AND effective_dt IS NOT NULL
GROUP BY team_member_id, effective_dt
