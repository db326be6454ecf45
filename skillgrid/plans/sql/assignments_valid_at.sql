-- Assignment rows valid at 2023-12-20 00:00:00.
SELECT * FROM ds_skill_group_assignment
WHERE effective_start_ts <= TIMESTAMP '2023-12-20 00:00:00'
  AND TIMESTAMP '2023-12-20 00:00:00' <= effective_end_ts
