-- The device table once every accepted reading and its health are applied.
WITH parsed AS (
WITH split_messages AS (
    SELECT seq, topic, value, sent_at, string_split(value, '|') AS f
    FROM reading_messages
), checked AS (
    SELECT *,
        CASE
            WHEN value IS NULL OR len(f) < 11 THEN 'too_few_fields'
            WHEN f[1] = '' THEN 'empty_ip'
            WHEN NOT regexp_full_match(f[9], '-?[0-9]+') OR TRY_CAST(f[9] AS INTEGER) IS NULL THEN 'bad_level'
            WHEN NOT regexp_full_match(f[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              OR NOT regexp_full_match(f[11], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_signal'
        END AS reason
    FROM split_messages
)
SELECT seq, topic, value, sent_at,
    CASE WHEN reason IS NULL THEN f[1] END AS ip,
    CASE WHEN reason IS NULL THEN f[2] END AS country,
    CASE WHEN reason IS NULL THEN f[3] END AS region,
    CASE WHEN reason IS NULL THEN f[4] END AS city,
    CASE WHEN reason IS NULL THEN f[5] END AS longitude,
    CASE WHEN reason IS NULL THEN f[6] END AS latitude,
    CASE WHEN reason IS NULL THEN f[7] END AS isp,
    CASE WHEN reason IS NULL THEN f[8] END AS org,
    CASE WHEN reason IS NULL THEN CAST(f[9] AS INTEGER) END AS level,
    CASE WHEN reason IS NULL THEN CAST(f[10] AS FLOAT) END AS signal_strength,
    CASE WHEN reason IS NULL THEN CAST(f[11] AS FLOAT) END AS signal_noise,
    reason
FROM checked
), ordered AS (
    SELECT seq, ip, sent_at, country, region, city, longitude, latitude, isp, org, level,
        signal_strength, signal_noise,
        row_number() OVER w AS rn,
        lag(signal_strength, 1) OVER w AS s1, lag(signal_strength, 2) OVER w AS s2,
        lag(signal_noise, 1) OVER w AS n1, lag(signal_noise, 2) OVER w AS n2
    FROM parsed
    WHERE reason IS NULL
    WINDOW w AS (PARTITION BY ip ORDER BY seq)
), averaged AS (
    SELECT *,
        CAST(CAST(CAST(coalesce(s2, 0)::FLOAT + coalesce(s1, 0)::FLOAT AS FLOAT) + signal_strength AS FLOAT)
             / least(rn, 3) AS FLOAT) AS avg_strength,
        CAST(CAST(CAST(coalesce(n2, 0)::FLOAT + coalesce(n1, 0)::FLOAT AS FLOAT) + signal_noise AS FLOAT)
             / least(rn, 3) AS FLOAT) AS avg_noise
    FROM ordered
), rolling AS (
    SELECT *, CASE WHEN avg_strength < 25 AND avg_noise > 65 THEN 1 ELSE 0 END AS health_status
    FROM averaged
), base AS (
    SELECT rtrim(ip) AS ip, country, region, city, longitude, latitude, isp, org, level,
        signal_strength, signal_noise, health_status
    FROM device_status
), latest AS (
    SELECT ip, arg_max(country, seq) AS country, arg_max(region, seq) AS region,
        arg_max(city, seq) AS city, arg_max(longitude, seq) AS longitude,
        arg_max(latitude, seq) AS latitude, arg_max(isp, seq) AS isp, arg_max(org, seq) AS org,
        arg_max(level, seq) AS level, arg_max(signal_strength, seq) AS signal_strength,
        arg_max(signal_noise, seq) AS signal_noise, arg_max(health_status, seq) AS health_status
    FROM rolling GROUP BY ip
), device_table AS (
    SELECT * FROM base WHERE ip NOT IN (SELECT ip FROM latest)
    UNION ALL
    SELECT * FROM latest
)
SELECT * FROM device_table
