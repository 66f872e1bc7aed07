-- Each non-empty route line as an address array keyed by its first hop.
SELECT line_id, string_split(route, '|')[1] AS first_hop, string_split(route, '|') AS path
FROM topology_lines WHERE route IS NOT NULL AND route <> ''
