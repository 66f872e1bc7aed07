-- The first host of each stored target list, as stored; null for invalid JSON.
SELECT list_id,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.hosts[0].host') END AS host
FROM probe_targets
