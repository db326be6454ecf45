-- Link rows valid at 2024-01-01 12:00:00, both ends inclusive.
SELECT * FROM skill_group_stream
WHERE effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
  AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts
