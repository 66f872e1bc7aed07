-- Per responding address: hop count and min, mean, max response time in ms.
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
), timed AS (
    SELECT ip, TRY_CAST(regexp_extract(response_time, '^([0-9.]+) ms', 1) AS DOUBLE) AS ms FROM hops
)
SELECT ip, count(*) AS hops, min(ms) AS min_ms, avg(ms) AS avg_ms, max(ms) AS max_ms
FROM timed GROUP BY ip
