-- Distinct non-empty routes with id, hop count and line count.
WITH routes AS (
    SELECT sha256(route) AS route_id, route, string_split(route, '|') AS path,
        len(string_split(route, '|')) AS hops, count(*) AS lines
    FROM topology_lines WHERE route IS NOT NULL AND route <> '' GROUP BY route
)
SELECT route_id, route, hops, lines FROM routes
