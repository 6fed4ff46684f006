SELECT hops[2] AS access_ip, hops[-1] AS destination, count(*) AS routes,
    count(*) FILTER (clear) AS clear_routes,
    first(topology ORDER BY len(hops), topology) FILTER (clear) AS best_topology
FROM (
    SELECT *, topology NOT IN (
        SELECT topology FROM stored_hops JOIN device_info USING (ip) WHERE health_status = 1
    ) AS clear
    FROM stored_routes
    WHERE len(hops) >= 3
)
GROUP BY ALL
