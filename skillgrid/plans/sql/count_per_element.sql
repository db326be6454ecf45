-- Rows per distinct skill code, NULL included.
SELECT skill_cd, COUNT(*) AS count FROM demand_stream_supply_skill GROUP BY skill_cd
