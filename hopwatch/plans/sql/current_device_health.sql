-- Per device: reading count, last seq, health at the last reading, ever flagged.
WITH rolling AS (
WITH parsed AS (
WITH split_messages AS (
    SELECT seq, topic, value, string_split(value, '|') AS f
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
SELECT seq, topic,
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
    SELECT seq, ip, signal_strength AS s, signal_noise AS n,
        row_number() OVER w AS rn,
        lag(signal_strength, 1) OVER w AS s1, lag(signal_strength, 2) OVER w AS s2,
        lag(signal_noise, 1) OVER w AS n1, lag(signal_noise, 2) OVER w AS n2,
        list(signal_strength) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS strengths,
        list(signal_noise) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS noises
    FROM parsed
    WHERE reason IS NULL
    WINDOW w AS (PARTITION BY ip ORDER BY seq)
), averaged AS (
    SELECT seq, ip, strengths, noises,
        CAST(CAST(CAST(coalesce(s2, 0)::FLOAT + coalesce(s1, 0)::FLOAT AS FLOAT) + s AS FLOAT)
             / least(rn, 3) AS FLOAT) AS avg_strength,
        CAST(CAST(CAST(coalesce(n2, 0)::FLOAT + coalesce(n1, 0)::FLOAT AS FLOAT) + n AS FLOAT)
             / least(rn, 3) AS FLOAT) AS avg_noise
    FROM ordered
)
SELECT seq, ip, avg_strength, strengths, avg_noise, noises,
    CASE WHEN avg_strength < 25 AND avg_noise > 65 THEN 1 ELSE 0 END AS health_status
FROM averaged
)
SELECT ip, count(*) AS readings, max(seq) AS last_seq,
    arg_max(avg_strength, seq) AS avg_strength, arg_max(avg_noise, seq) AS avg_noise,
    arg_max(health_status, seq) AS health_status, max(health_status) AS ever_unhealthy
FROM rolling
GROUP BY ip
