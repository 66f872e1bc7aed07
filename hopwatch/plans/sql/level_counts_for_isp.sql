-- Devices per level for the provider 'Northwind Cable', null level first.
SELECT level, count(*) AS devices FROM device_status WHERE isp = 'Northwind Cable'
GROUP BY level ORDER BY level NULLS FIRST
