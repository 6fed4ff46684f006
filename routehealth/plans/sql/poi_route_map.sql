SELECT topology, h.level, ip, next_ip, ip IN (SELECT ip FROM entered) AS is_poi,
    lon AS longitude, lat AS latitude, d.health_status
FROM stored_hops h LEFT JOIN device_info d USING (ip) LEFT JOIN placed_devices USING (ip)
WHERE topology IN (SELECT topology FROM stored_hops JOIN entered USING (ip))
