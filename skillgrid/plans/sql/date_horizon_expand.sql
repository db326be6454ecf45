-- Valid links repeated for each of the 84 horizon days.
WITH days AS (
  SELECT CAST(d AS DATE) AS effective_dt
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-25', INTERVAL 1 DAY) r(d))
SELECT l.skill_group_stream_id, l.demand_stream_id, l.skill_group_id, d.effective_dt
FROM skill_group_stream l, days d
WHERE l.effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
  AND TIMESTAMP '2024-01-01 12:00:00' <= l.effective_end_ts
