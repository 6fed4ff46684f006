WITH RECURSIVE best(ip, latency_ms) USING KEY (ip) AS (
    SELECT DISTINCT ip, 0::DOUBLE FROM logged_hops WHERE ip = '192.168.0.1'
    UNION ALL
    SELECT to_ip, offered
    FROM (
        SELECT to_ip, min(latency_ms + greatest(delays[(samples + 1) // 2], 0.1)) AS offered
        FROM best JOIN link_delays ON from_ip = ip
        GROUP BY to_ip
    )
    LEFT JOIN recurring.best known ON known.ip = to_ip
    WHERE coalesce(offered < known.latency_ms, true)
)
SELECT ip, latency_ms FROM (SELECT DISTINCT ip FROM logged_hops) LEFT JOIN best USING (ip)
