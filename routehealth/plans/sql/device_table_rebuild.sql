SELECT ip, $location, level, signal_strength, signal_noise, flag AS health_status,
    seq AS last_seq, readings
FROM last_readings JOIN (SELECT ip, count(*) AS readings FROM readings GROUP BY ip) USING (ip)
