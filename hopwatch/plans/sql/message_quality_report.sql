-- Messages per topic and validation outcome, with re-sent copies and devices.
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
), marked AS (
    SELECT topic, coalesce(reason, 'accepted') AS outcome, ip,
        seq > min(seq) OVER (PARTITION BY topic, value) AS resent
    FROM parsed
)
SELECT topic, outcome, count(*) AS messages, count(*) FILTER (WHERE resent) AS resent,
    count(DISTINCT ip) AS devices
FROM marked GROUP BY topic, outcome
