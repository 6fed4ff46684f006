SELECT access_ip, destination, ip, routes
FROM (
    SELECT *, hops[2] AS access_ip, hops[-1] AS destination,
        count(DISTINCT topology) OVER (PARTITION BY hops[2], hops[-1]) AS routes
    FROM stored_hops
    WHERE len(hops) >= 3
)
WHERE ip NOT IN (access_ip, destination)
GROUP BY ALL
HAVING count(DISTINCT topology) = routes AND min(level) > 1
