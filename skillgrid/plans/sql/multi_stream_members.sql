-- Member-days supplied to two or more streams.
SELECT team_member_id, effective_dt, COUNT(DISTINCT demand_stream_id) AS streams,
       list_sort(list(DISTINCT demand_stream_id)) AS stream_ids
FROM demand_stream_supply
WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
  AND demand_stream_id IS NOT NULL AND team_member_id IS NOT NULL AND effective_dt IS NOT NULL
GROUP BY team_member_id, effective_dt
HAVING COUNT(DISTINCT demand_stream_id) >= 2
