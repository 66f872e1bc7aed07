-- Links of the topology that traces confirm, add or never cross.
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
), stored_routes AS (
    SELECT sha256(route) AS route_id, route, string_split(route, '|') AS path,
        len(string_split(route, '|')) AS hops, count(*) AS lines
    FROM topology_lines WHERE route IS NOT NULL AND route <> '' GROUP BY route
), route_edges AS (
    SELECT DISTINCT route, lines, path[i] AS src, path[i + 1] AS dst
    FROM (SELECT route, lines, path, unnest(range(1, len(path))) AS i FROM stored_routes)
), edges AS (
    SELECT src, dst, count(*) AS routes, sum(lines)::BIGINT AS lines FROM route_edges GROUP BY src, dst
), crossed AS (
    SELECT DISTINCT trace_id, started_at, path[i] AS src, path[i + 1] AS dst
    FROM (SELECT *, unnest(range(1, len(path))) AS i FROM (SELECT *, string_split(route, '|') AS path FROM trace_routes))
), links AS (
    SELECT src, dst, count(*) AS traces, min(started_at) AS first_seen, max(started_at) AS last_seen
    FROM crossed GROUP BY src, dst
)
SELECT coalesce(l.src, e.src) AS src, coalesce(l.dst, e.dst) AS dst,
    CASE WHEN l.src IS NULL THEN 'unseen' WHEN e.src IS NULL THEN 'new' ELSE 'confirmed' END AS status,
    coalesce(l.traces, 0) AS traces, l.first_seen, l.last_seen
FROM links l FULL JOIN edges e ON l.src = e.src AND l.dst = e.dst
