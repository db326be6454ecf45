-- Open rows whose link is unknown, changed or not valid at 2024-01-01 12:00:00.
SELECT * FROM (
  SELECT a.ds_skill_group_assignment_id, a.skill_group_stream_id, a.effective_dt,
         CASE WHEN l.skill_group_stream_id IS NULL THEN 'unknown_link'
              WHEN a.demand_stream_id IS DISTINCT FROM l.demand_stream_id
                OR a.skill_group_id IS DISTINCT FROM l.skill_group_id THEN 'link_changed'
              WHEN NOT coalesce(l.effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
                        AND TIMESTAMP '2024-01-01 12:00:00' <= l.effective_end_ts, false) THEN 'link_invalid'
         END AS reason
  FROM ds_skill_group_assignment a
  LEFT JOIN skill_group_stream l ON l.skill_group_stream_id = a.skill_group_stream_id
  WHERE CAST(a.effective_end_ts AS DATE) = DATE '9999-12-31')
WHERE reason IS NOT NULL
