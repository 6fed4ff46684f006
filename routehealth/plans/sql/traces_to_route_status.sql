WITH routes AS (
    SELECT hops, count(*) AS traces
    FROM (SELECT list(named_ip ORDER BY level) AS hops FROM trace_hops WHERE ip <> '' GROUP BY trace_id)
    GROUP BY hops
)
SELECT array_to_string(hops, '|') AS topology, traces, len(hops)::INTEGER AS hop_count,
    (count(DISTINCT ip) FILTER (flag = 1))::INTEGER AS unhealthy_devices,
    (count(DISTINCT ip) FILTER (flag IS NULL))::INTEGER AS unknown_devices,
    arg_min(ip, place) FILTER (flag = 1) AS first_unhealthy_ip
FROM (SELECT *, unnest(hops) AS ip, generate_subscripts(hops, 1) AS place FROM routes)
LEFT JOIN last_readings USING (ip)
GROUP BY hops, traces
