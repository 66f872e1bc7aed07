-- Per address: distinct upstream and downstream neighbours and routes through it.
WITH routes AS (
    SELECT sha256(route) AS route_id, route, string_split(route, '|') AS path,
        len(string_split(route, '|')) AS hops, count(*) AS lines
    FROM topology_lines WHERE route IS NOT NULL AND route <> '' GROUP BY route
), positions AS (
    SELECT route_id, route, path, unnest(range(0, len(path))) AS pos FROM routes
), route_members AS (
    SELECT route_id, route, path, path[pos + 1] AS ip, min(pos) AS position
    FROM positions GROUP BY route_id, route, path, path[pos + 1]
), route_edges AS (
    SELECT DISTINCT route, lines, path[i] AS src, path[i + 1] AS dst
    FROM (SELECT route, lines, path, unnest(range(1, len(path))) AS i FROM routes)
), edges AS (
    SELECT src, dst, count(*) AS routes, sum(lines)::BIGINT AS lines FROM route_edges GROUP BY src, dst
), on_routes AS (
    SELECT ip, count(*) AS routes FROM route_members GROUP BY ip
)
SELECT o.ip,
    (SELECT count(DISTINCT e.src) FROM edges e WHERE e.dst = o.ip) AS in_degree,
    (SELECT count(DISTINCT e.dst) FROM edges e WHERE e.src = o.ip) AS out_degree,
    o.routes
FROM on_routes o
