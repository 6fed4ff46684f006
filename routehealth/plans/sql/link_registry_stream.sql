SELECT from_ip, named_ip AS to_ip, count(DISTINCT trace_id) AS traces,
    min(started_at) AS first_seen, max(started_at) AS last_seen
FROM (SELECT *, lag(named_ip) OVER (PARTITION BY trace_id ORDER BY level) AS from_ip FROM trace_hops)
WHERE from_ip <> named_ip
GROUP BY ALL
