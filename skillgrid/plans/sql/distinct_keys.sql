-- Distinct (stream, member) pairs of the supply table.
SELECT DISTINCT demand_stream_id, team_member_id FROM demand_stream_supply
