-- Per trace: final level and where it ended, with location.
WITH traces AS (
    SELECT DISTINCT ON (trace_id) trace_id, probe, target, started_at, output FROM trace_runs
), lines AS (
    SELECT trace_id, probe, target, started_at, unnest(l) AS line,
        unnest(range(1, len(l) + 1)) AS line_no
    FROM (SELECT *, string_split(output, chr(10)) AS l FROM traces)
), kept AS (
    SELECT *, split_part(substr(line, strpos(line, '(') + 1), ')', 1) AS ip,
        regexp_extract(line, '([0-9.]+ ms)', 1) AS response_time
    FROM lines
    WHERE strpos(line, '(') > 0 AND strpos(substr(line, strpos(line, '(') + 1), ')') > 0
      AND regexp_matches(line, '[0-9.]+ ms')
), hops AS (
    SELECT trace_id, probe, target, started_at, ip, response_time,
        row_number() OVER (PARTITION BY trace_id ORDER BY line_no)::INTEGER AS level
    FROM kept
), trace_routes AS (
    SELECT trace_id, probe, target, started_at,
        string_agg(CASE WHEN ip = '192.168.0.1' THEN 'localhost' ELSE ip END, '|' ORDER BY level) AS route,
        count(*)::INTEGER AS hops
    FROM hops GROUP BY trace_id, probe, target, started_at
), completeness AS (
    SELECT t.trace_id, t.target,
        (SELECT CASE WHEN strpos(l.line, '(') > 0 AND strpos(substr(l.line, strpos(l.line, '(') + 1), ')') > 0
                     THEN split_part(substr(l.line, strpos(l.line, '(') + 1), ')', 1) END
         FROM lines l WHERE l.trace_id = t.trace_id AND l.line_no = 1) AS destination,
        (SELECT count(*) FROM lines l WHERE l.trace_id = t.trace_id
            AND regexp_matches(l.line, '^[ \t]*[0-9]'))::INTEGER AS hop_lines,
        (SELECT count(*) FROM lines l WHERE l.trace_id = t.trace_id
            AND regexp_matches(l.line, '^[ \t]*[0-9]') AND strpos(l.line, '(') = 0)::INTEGER AS timeouts,
        (SELECT count(*) FROM hops h WHERE h.trace_id = t.trace_id)::INTEGER AS responding
    FROM traces t
), answers AS (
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
), last AS (
    SELECT trace_id, target, max(level) AS final_level, arg_max(ip, level) AS ip,
        arg_max(response_time, level) AS response_time
    FROM hops GROUP BY trace_id, target
)
SELECT h.trace_id, h.target, h.final_level, h.ip, h.response_time, coalesce(g.country, '') AS country, coalesce(g.region, '') AS region, coalesce(g.city, '') AS city, coalesce(g.longitude, '') AS longitude, coalesce(g.latitude, '') AS latitude, coalesce(g.isp, '') AS isp, coalesce(g.org, '') AS org
FROM last h LEFT JOIN lookup g USING (ip)
