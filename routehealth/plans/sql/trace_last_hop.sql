SELECT trace_id, host, coalesce(h.level, 0) AS level, ip, response_time, rtt_ms, $location
FROM traces LEFT JOIN located_hops h USING (trace_id)
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY h.level DESC) = 1
