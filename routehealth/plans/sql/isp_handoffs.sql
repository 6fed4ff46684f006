SELECT from_isp, isp AS to_isp, count(*) AS handoffs,
    count(DISTINCT (file_id, route_no)) AS traces, count(DISTINCT (from_ip, ip)) AS address_pairs
FROM (
    SELECT *, lag(isp) OVER trace AS from_isp, lag(ip) OVER trace AS from_ip
    FROM logged_hops
    WHERE isp <> ''
    WINDOW trace AS (PARTITION BY file_id, route_no ORDER BY line_no)
)
WHERE from_isp <> isp
GROUP BY ALL
