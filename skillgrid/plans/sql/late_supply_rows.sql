-- Per table and work day: all rows and rows loaded on a later day.
SELECT 'demand_stream_supply' AS source_table, effective_dt, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE CAST(last_updt_ts AS DATE) > effective_dt) AS late_rows
FROM demand_stream_supply WHERE effective_dt IS NOT NULL GROUP BY effective_dt
UNION ALL
SELECT 'demand_stream_supply_skill', effective_dt, COUNT(*),
       COUNT(*) FILTER (WHERE CAST(last_updt_ts AS DATE) > effective_dt)
FROM demand_stream_supply_skill WHERE effective_dt IS NOT NULL GROUP BY effective_dt
