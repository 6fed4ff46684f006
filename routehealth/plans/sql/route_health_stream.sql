SELECT topology,
    (count(DISTINCT ip) FILTER (coalesce(flag, health_status) = 1))::INTEGER AS unhealthy_devices,
    arg_min(ip, h.level) FILTER (coalesce(flag, health_status) = 1) AS first_unhealthy_ip,
    (count(DISTINCT ip) FILTER (flag IS NOT NULL))::INTEGER AS reporting_devices
FROM stored_hops h LEFT JOIN last_readings USING (ip) LEFT JOIN device_info USING (ip)
GROUP BY topology
