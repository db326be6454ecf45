-- Supply keys carrying more than one current row.
SELECT demand_stream_id, team_member_id, effective_dt, COUNT(*) AS current_rows,
       COUNT(DISTINCT (effective_end_ts, last_updt_ts)) AS distinct_rows
FROM demand_stream_supply
WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
  AND demand_stream_id IS NOT NULL AND team_member_id IS NOT NULL AND effective_dt IS NOT NULL
GROUP BY demand_stream_id, team_member_id, effective_dt
HAVING COUNT(*) > 1
