-- Active streams x the 84 horizon days 2024-01-01 .. 2024-03-24.
WITH active AS (
  SELECT DISTINCT demand_stream_id FROM skill_group_stream
  WHERE demand_stream_id IS NOT NULL
    AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts),
days AS (
  SELECT CAST(d AS DATE) AS effective_dt
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-25', INTERVAL 1 DAY) r(d))
SELECT a.demand_stream_id, d.effective_dt FROM active a, days d
