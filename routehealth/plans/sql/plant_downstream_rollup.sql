SELECT device_id, devices_below, addresses, coalesce(modems, 0) AS modems,
    coalesce(weak, 0) AS weak_modems, min_snr
FROM (
    SELECT c.device_id, count(*) - 1 AS devices_below,
        count(*) FILTER (below.device_type = 'address') AS addresses
    FROM chains c JOIN plant_devices below ON below.device_id = start_id
    GROUP BY ALL
)
LEFT JOIN served USING (device_id)
