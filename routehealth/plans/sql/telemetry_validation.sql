SELECT seq, r.seq IS NOT NULL AS accepted, r.* EXCLUDE (seq, topic, sent_at),
    if(r.seq IS NOT NULL, 0, NULL) AS health_status,
    CASE
        WHEN f IS NULL THEN 'no payload'
        WHEN len(f) < 11 THEN 'fewer than 11 fields'
        WHEN length(t.ip) NOT BETWEEN 1 AND 15 THEN 'ip is empty or too long'
        WHEN t.level IS NULL THEN 'level is not an integer'
        WHEN t.signal_strength IS NULL THEN 'signal_strength is not a number in range'
        WHEN t.signal_noise IS NULL THEN 'signal_noise is not a number in range'
    END AS error
FROM message_fields JOIN typed_messages t USING (seq) LEFT JOIN readings r USING (seq)
