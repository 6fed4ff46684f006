SELECT item_nbr, count(*) AS readings
FROM equipment_readings
WHERE port_type = 'BONDED'
GROUP BY ALL
ORDER BY item_nbr NULLS FIRST
