SELECT isp, health_status, count(DISTINCT d.ip) AS devices,
    count(DISTINCT h.ip) AS routed_devices, count(DISTINCT topology) AS routes
FROM (
    SELECT ip, isp, flag AS health_status FROM last_readings
    UNION ALL
    SELECT ip, isp, health_status FROM device_info ANTI JOIN readings USING (ip)
) d
LEFT JOIN (SELECT topology, ip FROM stored_hops UNION SELECT topology, ip FROM traced_hops) h
    ON h.ip = d.ip
GROUP BY ALL
