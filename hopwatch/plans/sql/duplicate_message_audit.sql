-- Message texts that arrived more than once, with copy counts and seq range.
SELECT value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
    count(DISTINCT topic)::INTEGER AS topics
FROM reading_messages
WHERE value <> ''
GROUP BY value
HAVING count(*) >= 2
