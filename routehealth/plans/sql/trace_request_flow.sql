SELECT trace_id, host, if(host IS NULL, 'bad_request', 'ok') AS status,
    if(host IS NULL, NULL, coalesce(lines, 0))::INTEGER AS hop_count,
    if(host IS NULL, NULL, coalesce(rendered, '')) AS payload
FROM traces
LEFT JOIN (
    SELECT trace_id, count(*) AS lines, string_agg(
        concat(iteration, '|', concat_ws('|', level, ip, response_time, $location), chr(10)),
        '' ORDER BY level) AS rendered
    FROM located_hops
    GROUP BY trace_id
) USING (trace_id)
