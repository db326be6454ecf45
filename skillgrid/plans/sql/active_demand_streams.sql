-- Distinct non-null demand streams of links valid at 2024-01-01 12:00:00.
SELECT DISTINCT demand_stream_id
FROM skill_group_stream
WHERE demand_stream_id IS NOT NULL
  AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
  AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts
