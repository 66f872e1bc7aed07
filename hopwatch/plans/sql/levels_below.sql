-- Devices per level below 30, sorted by level.
SELECT level, count(*) AS devices FROM device_status WHERE level < 30 GROUP BY level ORDER BY level
