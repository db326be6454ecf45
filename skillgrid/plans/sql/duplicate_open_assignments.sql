-- Natural keys held open by two or more rows.
SELECT effective_dt, team_member_id, demand_stream_id, skill_group_stream_id, skill_group_id,
       COUNT(*) AS open_rows, MIN(ds_skill_group_assignment_id) AS first_id,
       list_sort(list(DISTINCT batch_job_instance_log_id)) AS batch_ids
FROM ds_skill_group_assignment
WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
GROUP BY effective_dt, team_member_id, demand_stream_id, skill_group_stream_id, skill_group_id
HAVING COUNT(*) >= 2
