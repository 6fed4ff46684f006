SELECT floor(equip_stats_snr_val)::BIGINT AS snr_db, count(*) AS readings
FROM equipment_readings
WHERE isfinite(equip_stats_snr_val) AND equip_stats_snr_val < 30
GROUP BY ALL
ORDER BY snr_db
