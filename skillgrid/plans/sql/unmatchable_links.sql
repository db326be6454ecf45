-- Valid links whose group has no usable code valid at 2024-01-01 12:00:00.
SELECT l.skill_group_stream_id, l.demand_stream_id, l.skill_group_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM skill_group_mapping m WHERE m.skill_group_id = l.skill_group_id)
            THEN 'unknown_group' ELSE 'no_valid_requirement' END AS reason
FROM skill_group_stream l
WHERE l.demand_stream_id IS NOT NULL
  AND l.effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
  AND TIMESTAMP '2024-01-01 12:00:00' <= l.effective_end_ts
  AND NOT EXISTS (SELECT 1 FROM skill_group_mapping m
                  WHERE m.skill_group_id = l.skill_group_id AND m.skill_type_cd <> ''
                    AND m.effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
                    AND TIMESTAMP '2024-01-01 12:00:00' <= m.effective_end_ts)
