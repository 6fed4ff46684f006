WITH RECURSIVE reaches(ip, other) AS (
    SELECT ip, ip FROM stored_nodes
    UNION
    SELECT ip, to_ip FROM reaches JOIN stored_links ON from_ip = other
)
SELECT there.ip, min(there.other) AS group_ip, count(*) AS group_size
FROM reaches there JOIN reaches back ON there.ip = back.other AND there.other = back.ip
GROUP BY there.ip
