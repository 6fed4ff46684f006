SELECT topology, count(*)::INTEGER AS hop_count,
    (count(DISTINCT ip) FILTER (health_status = 1))::INTEGER AS unhealthy_devices,
    (count(DISTINCT ip) FILTER (coalesce(health_status, 2) NOT IN (0, 1)))::INTEGER
        AS unknown_devices,
    min(h.level) FILTER (health_status = 1) AS first_unhealthy_level,
    arg_min(ip, h.level) FILTER (health_status = 1) AS first_unhealthy_ip
FROM stored_hops h LEFT JOIN device_info USING (ip)
GROUP BY topology
