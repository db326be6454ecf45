-- Natural keys of batch 33 not in batch 35 and the reverse.
WITH a AS (SELECT DISTINCT effective_dt, team_member_id, demand_stream_id, skill_group_stream_id, skill_group_id
           FROM ds_skill_group_assignment WHERE batch_job_instance_log_id = 33),
     b AS (SELECT DISTINCT effective_dt, team_member_id, demand_stream_id, skill_group_stream_id, skill_group_id
           FROM ds_skill_group_assignment WHERE batch_job_instance_log_id = 35)
SELECT *, 'only_first' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'only_second' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
