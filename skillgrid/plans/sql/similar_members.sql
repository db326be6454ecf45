-- Pairs of members whose current skills over the horizon overlap by 0.6 or more.
WITH held AS (
  SELECT DISTINCT team_member_id, skill_cd FROM demand_stream_supply_skill
  WHERE team_member_id IS NOT NULL AND skill_cd <> '' AND CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
    AND effective_dt BETWEEN DATE '2024-01-01' AND DATE '2024-01-01' + 83),
sizes AS (SELECT team_member_id, COUNT(*) AS n FROM held GROUP BY team_member_id),
shared AS (
  SELECT a.team_member_id AS member_a, b.team_member_id AS member_b, COUNT(*) AS shared_skills
  FROM held a JOIN held b ON a.skill_cd = b.skill_cd AND a.team_member_id < b.team_member_id GROUP BY ALL)
SELECT member_a, member_b, shared_skills, shared_skills / (x.n + y.n - shared_skills) AS similarity
FROM shared JOIN sizes x ON x.team_member_id = member_a JOIN sizes y ON y.team_member_id = member_b
WHERE shared_skills / (x.n + y.n - shared_skills) >= CAST(0.6 AS DOUBLE)
