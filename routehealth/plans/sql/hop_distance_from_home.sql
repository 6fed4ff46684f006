WITH RECURSIVE reached(ip, distance, previous_ip) USING KEY (ip) AS (
    SELECT ip, 0, NULL::VARCHAR FROM stored_nodes WHERE ip = 'localhost'
    UNION ALL
    SELECT to_ip, min(distance) + 1, min(from_ip)
    FROM reached JOIN stored_links ON from_ip = ip
    WHERE to_ip NOT IN (SELECT ip FROM recurring.reached)
    GROUP BY to_ip
)
SELECT ip, distance, previous_ip FROM stored_nodes LEFT JOIN reached USING (ip)
