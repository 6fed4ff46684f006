WITH suspects AS (SELECT * FROM served WHERE measured >= 3 AND 5 * weak >= 4 * measured)
SELECT device_id, device_type, node, measured AS modems, weak AS weak_modems
FROM suspects JOIN plant_devices USING (device_id)
WHERE device_id NOT IN (SELECT start_id FROM chains JOIN suspects USING (device_id) WHERE steps > 0)
