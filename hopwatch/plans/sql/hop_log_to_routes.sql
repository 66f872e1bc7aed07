-- Routes folded from the hop log: a new route at every level-1 line.
WITH hop_lines AS (
    SELECT DISTINCT log_file, line_no, line FROM hop_log
), fields AS (
    SELECT log_file, line_no, list_transform(string_split(line, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f,
        string_split(line, '|')[2] AS raw_level
    FROM hop_lines WHERE len(string_split(line, '|')) >= 11
), usable AS (
    SELECT * FROM fields WHERE raw_level <> 'level'
), numbered AS (
    SELECT log_file, line_no, f[3] AS ip,
        sum(CASE WHEN f[2] = '1' THEN 1 ELSE 0 END) OVER (PARTITION BY log_file ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS route_no
    FROM usable
)
SELECT log_file, route_no::INTEGER AS route_no,
    string_agg(CASE WHEN ip = '192.168.0.1' THEN 'localhost' ELSE ip END, '|' ORDER BY line_no) AS route,
    count(*)::INTEGER AS hops
FROM numbered WHERE route_no > 0 GROUP BY log_file, route_no
