SELECT array_to_string(hops[earlier:level], '|') AS loop_path, level - earlier AS loop_length,
    count(*) AS occurrences, count(DISTINCT (file_id, line_no)) AS line_count
FROM (
    SELECT *, lag(level) OVER (PARTITION BY file_id, line_no, ip ORDER BY level) AS earlier
    FROM traced_hops
)
WHERE earlier IS NOT NULL
GROUP BY ALL
