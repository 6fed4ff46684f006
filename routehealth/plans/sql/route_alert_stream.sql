SELECT seq, topology, ip, if(flag = 1, 'raised', 'cleared') AS kind, level
FROM (
    SELECT seq, ip, flag FROM flagged
    QUALIFY flag <> lag(flag, 1, 0) OVER (PARTITION BY ip ORDER BY seq)
)
LEFT JOIN (
    SELECT ip, topology, min(level) AS level FROM traced_hops WHERE level > 1 GROUP BY ALL
) USING (ip)
