-- Rows naming a member never supplied that day, or else an unknown batch.
SELECT * FROM (
  SELECT a.ds_skill_group_assignment_id, a.team_member_id, a.effective_dt, a.batch_job_instance_log_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM demand_stream_supply s
                               WHERE s.team_member_id = a.team_member_id AND s.effective_dt = a.effective_dt)
                THEN 'member_not_supplied'
              WHEN NOT EXISTS (SELECT 1 FROM batch_job_instance_log b
                               WHERE b.batch_job_instance_log_id = a.batch_job_instance_log_id)
                THEN 'unknown_batch' END AS reason
  FROM ds_skill_group_assignment a)
WHERE reason IS NOT NULL
