-- Horizon supply of active streams whose member holds no usable current skill that day.
WITH active AS (
  SELECT DISTINCT demand_stream_id FROM skill_group_stream
  WHERE demand_stream_id IS NOT NULL
    AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
    AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts)
SELECT DISTINCT s.demand_stream_id, s.team_member_id, s.effective_dt
FROM demand_stream_supply s
WHERE s.team_member_id IS NOT NULL
  AND CAST(s.effective_end_ts AS DATE) = DATE '9999-12-31'
  AND s.effective_dt BETWEEN DATE '2024-01-01' AND DATE '2024-03-24'
  AND s.demand_stream_id IN (SELECT demand_stream_id FROM active)
  AND NOT EXISTS (SELECT 1 FROM demand_stream_supply_skill k
                  WHERE k.team_member_id = s.team_member_id AND k.effective_dt = s.effective_dt
                    AND CAST(k.effective_end_ts AS DATE) = DATE '9999-12-31' AND k.skill_cd <> '')
