SELECT start_id AS start_device_id, steps AS topology_level, device_id AS device_of_interest,
    next_device_id AS next_device_of_interest, coalesce(weak / nullif(measured, 0), 0) AS mer_flag
FROM chains LEFT JOIN served USING (device_id)
WHERE start_id IN (SELECT plant_device_id FROM poi_requests)
