SELECT * FROM device_info ORDER BY ip LIMIT 1000
