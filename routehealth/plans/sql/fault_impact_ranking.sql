WITH faults AS (SELECT ip FROM device_info WHERE health_status = 1),
broken AS (
    SELECT topology, hops[-1] AS destination, arg_min(ip, level) AS first_ip, list(DISTINCT ip) AS ips
    FROM stored_hops JOIN faults USING (ip)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY sole_fault_routes DESC, routes DESC, ip) AS priority
FROM (
    SELECT ip, count(topology) AS routes, count(DISTINCT destination) AS destinations,
        count(*) FILTER (first_ip = ip) AS first_fault_routes,
        count(*) FILTER (len(ips) = 1) AS sole_fault_routes
    FROM faults LEFT JOIN (SELECT *, unnest(ips) AS ip FROM broken) USING (ip)
    GROUP BY ip
)
