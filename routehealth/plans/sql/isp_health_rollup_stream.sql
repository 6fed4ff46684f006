SELECT (2 - bit_count(grouping(isp, country)))::INTEGER AS depth, isp, country,
    count(*) AS devices, count(*) FILTER (flag = 1) AS unhealthy
FROM last_readings
GROUP BY ROLLUP (isp, country)
HAVING count(*) > 0
