WITH members AS (SELECT DISTINCT topology, ip, list_unique(hops) AS n FROM stored_hops)
SELECT a.topology AS topology_a, b.topology AS topology_b,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM members a JOIN members b ON a.ip = b.ip AND a.topology < b.topology
GROUP BY a.topology, b.topology, a.n, b.n
HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
