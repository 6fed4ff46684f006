SELECT ip AS msg_key,
    concat(ip, '|', country, '|', region, '|', city, '|', longitude, '|', latitude, '|', isp, '|',
        org, '|', level, '|', signal_strength, '|', signal_noise) AS payload
FROM device_info
