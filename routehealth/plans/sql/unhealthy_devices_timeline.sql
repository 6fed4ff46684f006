SELECT minute_start, count(*) AS known_devices, count(*) FILTER (flag = 1) AS unhealthy_devices
FROM (
    SELECT minute_start, ip, arg_max(flag, seq) AS flag
    FROM (SELECT DISTINCT date_trunc('minute', sent_at) AS minute_start FROM readings)
    JOIN flagged ON sent_at < minute_start + INTERVAL 1 MINUTE
    GROUP BY ALL
)
GROUP BY ALL
