SELECT equip_addr, count(*)::INTEGER AS poll_count, max(polled_at) AS last_polled_at,
    avg(snr) AS avg_snr, (round(avg(snr), 6) < 25)::INTEGER AS health_status
FROM (
    SELECT * FROM polls WHERE snr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY equip_addr ORDER BY polled_at DESC) <= 3
)
GROUP BY equip_addr
