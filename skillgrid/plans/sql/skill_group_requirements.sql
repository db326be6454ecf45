-- Packed required codes of each link valid at 2024-01-01 12:00:00.
WITH req AS (
  SELECT skill_group_id, string_agg(skill_type_cd, '|' ORDER BY skill_type_cd) AS skills
  FROM skill_group_mapping
  WHERE effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts
  GROUP BY skill_group_id)
SELECT l.demand_stream_id, l.skill_group_id, l.skill_group_stream_id, r.skills
FROM skill_group_stream l JOIN req r ON r.skill_group_id = l.skill_group_id
WHERE l.demand_stream_id IS NOT NULL
  AND l.effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
  AND TIMESTAMP '2024-01-01 12:00:00' <= l.effective_end_ts
