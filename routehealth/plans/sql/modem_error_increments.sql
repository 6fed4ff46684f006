SELECT equip_addr, polled_at::DATE AS poll_day,
    coalesce(sum(if(t3 < last_t3, t3, t3 - last_t3)), 0)::BIGINT AS t3_errors,
    coalesce(sum(if(fec < last_fec, fec, fec - last_fec)), 0)::BIGINT AS fec_errors,
    count(*) FILTER (t3 < last_t3 OR fec < last_fec) AS restarts
FROM (
    SELECT *, lag(t3 IGNORE NULLS) OVER modem AS last_t3, lag(fec IGNORE NULLS) OVER modem AS last_fec
    FROM (
        SELECT equip_addr, polled_at, if(equip_stats_t3_val >= 0, equip_stats_t3_val, NULL) AS t3,
            if(equip_stats_fec_val >= 0, equip_stats_fec_val, NULL) AS fec
        FROM polls
    )
    WINDOW modem AS (PARTITION BY equip_addr ORDER BY polled_at)
)
GROUP BY ALL
