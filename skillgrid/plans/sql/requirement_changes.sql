-- Codes added to or removed from group requirements between 2023-06-01 and 2024-01-01 12:00.
WITH r1 AS (SELECT DISTINCT skill_group_id, skill_type_cd FROM skill_group_mapping
            WHERE skill_type_cd <> '' AND effective_start_ts <= TIMESTAMP '2023-06-01 00:00:00'
              AND TIMESTAMP '2023-06-01 00:00:00' <= effective_end_ts),
     r2 AS (SELECT DISTINCT skill_group_id, skill_type_cd FROM skill_group_mapping
            WHERE skill_type_cd <> '' AND effective_start_ts <= TIMESTAMP '2024-01-01 12:00:00'
              AND TIMESTAMP '2024-01-01 12:00:00' <= effective_end_ts)
SELECT *, 'added' AS change FROM (SELECT * FROM r2 EXCEPT SELECT * FROM r1)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM r1 EXCEPT SELECT * FROM r2)
