-- Per address: complete answers, failures, distinct providers and provider changes.
WITH answers AS (
    SELECT ip, fetched_at, body,
        CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
    FROM geo_responses
), fields AS (
    SELECT ip, fetched_at, body,
        json_extract(doc, '$.country') AS j_country, json_extract(doc, '$.region') AS j_region,
        json_extract(doc, '$.city') AS j_city, json_extract(doc, '$.lon') AS j_lon,
        json_extract(doc, '$.lat') AS j_lat, json_extract(doc, '$.isp') AS j_isp,
        json_extract(doc, '$.org') AS j_org, json_extract(doc, '$.zip') AS j_zip
    FROM answers
), flagged AS (
    SELECT *, coalesce(json_type(j_country) <> 'NULL' AND json_type(j_region) <> 'NULL'
        AND json_type(j_city) <> 'NULL' AND json_type(j_lon) <> 'NULL'
        AND json_type(j_lat) <> 'NULL' AND json_type(j_isp) <> 'NULL'
        AND json_type(j_org) <> 'NULL' AND json_type(j_zip) <> 'NULL', false) AS complete
    FROM fields
), complete AS (
    SELECT ip, fetched_at, body,
        trim(json_extract_string(j_country, '$'), ' ' || chr(9) || chr(13) || chr(10)) AS country,
        trim(json_extract_string(j_region, '$'), ' ' || chr(9) || chr(13) || chr(10)) AS region,
        trim(json_extract_string(j_city, '$'), ' ' || chr(9) || chr(13) || chr(10)) AS city,
        trim(json_extract_string(j_lon, '$'), ' ' || chr(9) || chr(13) || chr(10)) AS longitude,
        trim(json_extract_string(j_lat, '$'), ' ' || chr(9) || chr(13) || chr(10)) AS latitude,
        trim(json_extract_string(j_isp, '$'), ' ' || chr(9) || chr(13) || chr(10)) AS isp,
        trim(json_extract_string(j_org, '$'), ' ' || chr(9) || chr(13) || chr(10)) AS org,
        trim(json_extract_string(j_zip, '$'), ' ' || chr(9) || chr(13) || chr(10)) AS zip
    FROM flagged WHERE complete
), lookup AS (
    SELECT ip, arg_max(fetched_at, (fetched_at, -rank_body)) AS fetched_at,
        arg_max(country, (fetched_at, -rank_body)) AS country,
        arg_max(region, (fetched_at, -rank_body)) AS region,
        arg_max(city, (fetched_at, -rank_body)) AS city,
        arg_max(longitude, (fetched_at, -rank_body)) AS longitude,
        arg_max(latitude, (fetched_at, -rank_body)) AS latitude,
        arg_max(isp, (fetched_at, -rank_body)) AS isp,
        arg_max(org, (fetched_at, -rank_body)) AS org,
        arg_max(zip, (fetched_at, -rank_body)) AS zip
    FROM (SELECT *, dense_rank() OVER (ORDER BY body) AS rank_body FROM complete)
    GROUP BY ip
), counts AS (
    SELECT ip, count(*) FILTER (WHERE complete) AS answers,
        count(*) FILTER (WHERE NOT complete) AS failed
    FROM flagged GROUP BY ip
), providers AS (
    SELECT ip, count(DISTINCT isp) AS isps FROM complete GROUP BY ip
), changes AS (
    SELECT ip, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> isp) AS isp_changes
    FROM (SELECT ip, isp, lag(isp) OVER (PARTITION BY ip ORDER BY fetched_at, body) AS prev FROM complete)
    GROUP BY ip
)
SELECT c.ip, c.answers, c.failed, p.isps, coalesce(x.isp_changes, 0) AS isp_changes
FROM counts c JOIN providers p USING (ip) LEFT JOIN changes x USING (ip) WHERE c.answers > 0
