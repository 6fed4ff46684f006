WITH RECURSIVE down AS (SELECT ip FROM device_info WHERE health_status = 1),
reached(ip, avoiding, distance) USING KEY (ip, avoiding) AS (
    SELECT ip, unnest([false, true]), 0 FROM stored_nodes WHERE ip = 'localhost'
    UNION ALL
    SELECT DISTINCT to_ip, r.avoiding, r.distance + 1
    FROM reached r JOIN stored_links ON from_ip = r.ip
    ANTI JOIN recurring.reached seen ON seen.ip = to_ip AND seen.avoiding = r.avoiding
    WHERE NOT (r.avoiding AND to_ip IN (SELECT ip FROM down))
)
SELECT ip, status, if(status = 'reachable', clear - shortest, NULL) AS extra_links
FROM (
    SELECT *, CASE
        WHEN ip IN (SELECT ip FROM down) THEN 'down'
        WHEN shortest IS NULL THEN 'unreachable'
        WHEN clear IS NULL THEN 'cut_off'
        ELSE 'reachable'
    END AS status
    FROM stored_nodes
    LEFT JOIN (SELECT ip, distance AS shortest FROM reached WHERE NOT avoiding) USING (ip)
    LEFT JOIN (SELECT ip, distance AS clear FROM reached WHERE avoiding) USING (ip)
)
