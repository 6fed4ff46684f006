SELECT topology, device_topology.topology IS NULL AS is_new, coalesce(traced, 0) AS traces,
    coalesce(located, 0)::BIGINT AS located_hops
FROM device_topology
FULL JOIN (
    SELECT topology, count(*) AS traced, sum(located) AS located
    FROM (
        SELECT string_agg(if(hop = '192.168.0.1', 'localhost', hop), '|' ORDER BY level) AS topology,
            count(*) FILTER (trim(country, '|' || $blank) <> '') AS located
        FROM (
            SELECT *, trim(translate(ip, '|' || chr(13), '  '), $blank) AS hop FROM located_hops
        )
        WHERE trace_id IN (SELECT trace_id FROM traces WHERE host IS NOT NULL)
        GROUP BY trace_id
    )
    WHERE topology <> ''
    GROUP BY ALL
) USING (topology)
