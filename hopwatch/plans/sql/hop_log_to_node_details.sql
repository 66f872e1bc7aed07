-- Distinct address, location and level rows; the gateway at level 1 gets the home location.
WITH hop_lines AS (
    SELECT DISTINCT log_file, line_no, line FROM hop_log
), fields AS (
    SELECT log_file, line_no, list_transform(string_split(line, '|'), lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f,
        string_split(line, '|')[2] AS raw_level
    FROM hop_lines WHERE len(string_split(line, '|')) >= 11
), usable AS (
    SELECT * FROM fields WHERE raw_level <> 'level'
), typed AS (
    SELECT f, CAST(f[2] AS INTEGER) AS level FROM usable
    WHERE regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)
SELECT DISTINCT
    CASE WHEN home THEN 'localhost' ELSE f[3] END AS ip,
    CASE WHEN home THEN 'Arvenia' ELSE f[5] END AS country,
    CASE WHEN home THEN 'North Vale' ELSE f[6] END AS region,
    CASE WHEN home THEN 'Alba' ELSE f[7] END AS city,
    CASE WHEN home THEN '-78.1' ELSE f[8] END AS longitude,
    CASE WHEN home THEN '35.2' ELSE f[9] END AS latitude,
    CASE WHEN home THEN 'Northwind Cable' ELSE f[10] END AS isp,
    CASE WHEN home THEN 'Northwind Cable' ELSE f[11] END AS org,
    level
FROM (SELECT *, f[3] = '192.168.0.1' AND level = 1 AS home FROM typed)
