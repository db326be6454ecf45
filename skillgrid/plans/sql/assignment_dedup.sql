-- The earliest created open row of each natural key.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY effective_dt, team_member_id, demand_stream_id, skill_group_stream_id, skill_group_id
    ORDER BY create_ts, ds_skill_group_assignment_id) AS rn
  FROM ds_skill_group_assignment
  WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31')
WHERE rn = 1
