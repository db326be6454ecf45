-- Pairs of groups with the same non-empty required set at 2024-01-01 12:00:00.
WITH s AS (
  SELECT skill_group_id, list_sort(list(DISTINCT skill_type_cd)) AS skills
  FROM skill_group_mapping
  WHERE skill_type_cd <> '' AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts
  GROUP BY skill_group_id)
SELECT a.skill_group_id AS group_a, b.skill_group_id AS group_b, a.skills
FROM s a JOIN s b ON a.skills = b.skills AND a.skill_group_id < b.skill_group_id
