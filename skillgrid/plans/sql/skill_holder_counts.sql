-- Distinct current holders per day and code.
SELECT effective_dt, skill_cd, COUNT(DISTINCT team_member_id) AS holders
FROM demand_stream_supply_skill
WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
  AND team_member_id IS NOT NULL AND effective_dt IS NOT NULL AND skill_cd <> ''
GROUP BY effective_dt, skill_cd
