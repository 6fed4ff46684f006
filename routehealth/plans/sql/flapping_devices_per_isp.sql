SELECT isp, (row_number() OVER (PARTITION BY isp ORDER BY flips DESC, ip))::INTEGER AS "position",
    ip, flips, readings
FROM (
    SELECT ip, arg_max(isp, seq) AS isp, count(*) FILTER (flipped) AS flips, count(*) AS readings
    FROM (SELECT *, flag <> lag(flag) OVER (PARTITION BY ip ORDER BY seq) AS flipped FROM flagged)
    GROUP BY ip
)
WHERE flips > 0
QUALIFY "position" <= 10
