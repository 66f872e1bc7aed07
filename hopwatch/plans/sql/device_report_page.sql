-- First 1000 devices by address in binary order.
SELECT rtrim(ip) AS ip, country, region, city, longitude, latitude, isp, org, level,
    signal_strength, signal_noise, health_status
FROM device_status ORDER BY rtrim(ip) LIMIT 1000
