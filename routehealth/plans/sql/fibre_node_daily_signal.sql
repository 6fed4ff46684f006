SELECT coalesce(cmts_name, '') AS cmts_name, coalesce(node, '') AS node,
    polled_at::DATE AS poll_day, count(*) AS polls, count(DISTINCT equip_addr) AS modems,
    count(DISTINCT equip_addr) FILTER (snr < 25) AS weak_modems, avg(snr) AS avg_snr,
    min(snr) AS min_snr, max(equip_stats_tx_val) AS max_tx, min(equip_stats_rx_val) AS min_rx
FROM polls
GROUP BY 1, 2, 3
