-- The device table with every column as trimmed text and nulls as ''.
SELECT coalesce(trim(ip::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS ip, coalesce(trim(country::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS country, coalesce(trim(region::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS region, coalesce(trim(city::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS city, coalesce(trim(longitude::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS longitude, coalesce(trim(latitude::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS latitude, coalesce(trim(isp::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS isp, coalesce(trim(org::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS org, coalesce(trim(level::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS level, coalesce(trim(signal_strength::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS signal_strength, coalesce(trim(signal_noise::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS signal_noise, coalesce(trim(health_status::VARCHAR, ' ' || chr(9) || chr(13) || chr(10)), '') AS health_status
FROM device_status
