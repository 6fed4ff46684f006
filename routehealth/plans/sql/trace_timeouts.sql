WITH charged AS (
    SELECT h.trace_id, h.level, count(*) AS timeouts
    FROM trace_lines l
    ASOF JOIN trace_hops h ON l.trace_id = h.trace_id AND l.line_no > h.line_no
    WHERE regexp_full_match(trim(line, $blank), '[0-9]+[ *]*\*[ *]*')
    GROUP BY ALL
)
SELECT ip, count(*) AS visits, coalesce(sum(timeouts), 0)::BIGINT AS timeouts_after,
    count(timeouts) FILTER (is_last) AS dead_ends
FROM (SELECT *, level = max(level) OVER (PARTITION BY trace_id) AS is_last FROM trace_hops)
LEFT JOIN charged USING (trace_id, level)
GROUP BY ip
