-- Per batch id of either table: row counts, members, date range and run status.
WITH ids AS (
  SELECT batch_job_instance_log_id FROM ds_skill_group_assignment
  UNION SELECT batch_job_instance_log_id FROM batch_job_instance_log)
SELECT i.batch_job_instance_log_id, l.job_name, l.status,
       (SELECT COUNT(*) FROM ds_skill_group_assignment a WHERE a.batch_job_instance_log_id = i.batch_job_instance_log_id) AS rows,
       (SELECT COUNT(*) FROM ds_skill_group_assignment a WHERE a.batch_job_instance_log_id = i.batch_job_instance_log_id
          AND CAST(a.effective_end_ts AS DATE) = DATE '9999-12-31') AS open_rows,
       (SELECT COUNT(DISTINCT team_member_id) FROM ds_skill_group_assignment a WHERE a.batch_job_instance_log_id = i.batch_job_instance_log_id) AS members,
       (SELECT MIN(effective_dt) FROM ds_skill_group_assignment a WHERE a.batch_job_instance_log_id = i.batch_job_instance_log_id) AS first_dt,
       (SELECT MAX(effective_dt) FROM ds_skill_group_assignment a WHERE a.batch_job_instance_log_id = i.batch_job_instance_log_id) AS last_dt
FROM ids i LEFT JOIN batch_job_instance_log l ON l.batch_job_instance_log_id = i.batch_job_instance_log_id
