WITH RECURSIVE down AS (SELECT ip FROM device_info WHERE health_status = 1),
adjacent AS (
    SELECT from_ip, to_ip FROM stored_links UNION SELECT to_ip, from_ip FROM stored_links
),
joined(ip, other) AS (
    SELECT ip, ip FROM down
    UNION
    SELECT j.ip, to_ip FROM joined j JOIN adjacent ON from_ip = other JOIN down ON down.ip = to_ip
)
SELECT ip, min(other) AS island_ip, count(*) AS island_size FROM joined GROUP BY ip
