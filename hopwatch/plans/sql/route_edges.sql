-- Directed edges of consecutive addresses, with route and line counts.
WITH routes AS (
    SELECT sha256(route) AS route_id, route, string_split(route, '|') AS path,
        len(string_split(route, '|')) AS hops, count(*) AS lines
    FROM topology_lines WHERE route IS NOT NULL AND route <> '' GROUP BY route
), route_edges AS (
    SELECT DISTINCT route, lines, path[i] AS src, path[i + 1] AS dst
    FROM (SELECT route, lines, path, unnest(range(1, len(path))) AS i FROM routes)
), edges AS (
    SELECT src, dst, count(*) AS routes, sum(lines)::BIGINT AS lines FROM route_edges GROUP BY src, dst
)
SELECT src, dst, routes, lines FROM edges
