SELECT request_id, ip, d.ip IS NOT NULL AS found, d.* EXCLUDE (ip)
FROM entered LEFT JOIN device_info d USING (ip)
