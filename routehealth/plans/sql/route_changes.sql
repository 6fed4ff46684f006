WITH changes AS (
    SELECT *, lag(trace_id) OVER series AS previous_trace_id, lag(hops) OVER series AS earlier
    FROM trace_paths
    WINDOW series AS (PARTITION BY collector_id, host ORDER BY started_at, trace_id)
    QUALIFY earlier <> hops
)
SELECT trace_id, collector_id, host, previous_trace_id,
    list_filter(range(1, len(hops) + 2), lambda n: hops[n] IS DISTINCT FROM earlier[n])[1]::INTEGER
        AS diverges_at,
    earlier[diverges_at] AS old_ip, hops[diverges_at] AS new_ip
FROM changes
