WITH RECURSIVE nodes AS (SELECT ip, count(*) OVER () AS n FROM (SELECT DISTINCT ip FROM traced_hops)),
shares AS (
    SELECT *, traversals / sum(traversals) OVER (PARTITION BY from_ip) AS part FROM traced_links
),
scores(iteration, ip, score) AS (
    SELECT 0, ip, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, ip, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores WHERE ip NOT IN (SELECT from_ip FROM shares)
    ) / n)
    FROM scores JOIN nodes USING (ip)
    LEFT JOIN (
        SELECT to_ip AS ip, sum(score * part) AS received
        FROM scores s JOIN shares ON from_ip = s.ip
        GROUP BY to_ip
    ) USING (ip)
    WHERE iteration < 20
)
SELECT ip, score FROM scores WHERE iteration = 20
