SELECT ip, $location, level, signal_strength, signal_noise, flag AS health_status FROM last_readings
UNION ALL
SELECT * FROM device_info ANTI JOIN readings USING (ip)
