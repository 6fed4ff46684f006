SELECT ip, ip IN (SELECT ip FROM stored_nodes) AS on_route,
    ip IN (SELECT ip FROM node_rows) AS in_node_file,
    ip IN (SELECT ip FROM device_info) AS "stored",
    count(seq) AS readings, max(sent_at) AS last_sent_at,
    CASE
        WHEN count(seq) = 0 THEN 'never_reported'
        WHEN max(sent_at) >= (SELECT max(sent_at) FROM readings) - INTERVAL 60 SECOND
            THEN 'reporting'
        ELSE 'silent'
    END AS status
FROM (
    SELECT ip FROM stored_nodes UNION SELECT ip FROM node_rows
    UNION SELECT ip FROM device_info UNION SELECT ip FROM readings
)
LEFT JOIN readings USING (ip)
WHERE ip <> ''
GROUP BY ip
