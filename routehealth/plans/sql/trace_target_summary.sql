SELECT host, count(*) AS traces, count(DISTINCT hops) AS paths,
    count(DISTINCT hops[-1]) AS last_hops, min(len(hops))::INTEGER AS min_hops,
    max(len(hops))::INTEGER AS max_hops,
    count(*) FILTER (list_unique(hops) < len(hops)) AS looping_traces,
    max(alike) / count(*) AS top_path_share
FROM (SELECT *, count(*) OVER (PARTITION BY host, hops) AS alike FROM trace_paths)
GROUP BY host
