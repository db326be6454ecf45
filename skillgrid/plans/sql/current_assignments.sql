-- Open assignment rows.
SELECT * FROM ds_skill_group_assignment WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
