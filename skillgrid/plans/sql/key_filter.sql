-- Supply rows of stream 410001 on 2024-01-15.
SELECT * FROM demand_stream_supply
WHERE demand_stream_id = 410001 AND effective_dt = DATE '2024-01-15'
