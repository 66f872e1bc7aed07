-- Catalogued devices per device type, compared exactly; null is its own group.
SELECT device_type, count(*) AS devices FROM device_catalog GROUP BY device_type
