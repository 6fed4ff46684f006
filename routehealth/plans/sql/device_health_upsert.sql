SELECT ip, $location, level, signal_strength, signal_noise,
    coalesce(flag, health_status) AS health_status
FROM device_info FULL JOIN (SELECT ip, flag FROM last_readings) USING (ip)
