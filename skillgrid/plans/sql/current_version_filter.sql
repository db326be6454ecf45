-- Member skill rows ending on 9999-12-31 at any time of day.
SELECT * FROM demand_stream_supply_skill
WHERE CAST(effective_end_ts AS DATE) = DATE '9999-12-31'
