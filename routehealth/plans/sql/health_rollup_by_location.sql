SELECT (3 - bit_count(grouping(country, region, city)))::INTEGER AS depth, country, region, city,
    count(*) AS devices, count(*) FILTER (health_status = 1) AS unhealthy,
    count(*) FILTER (coalesce(health_status, 2) NOT IN (0, 1)) AS "unknown",
    unhealthy / nullif(devices, 0) AS unhealthy_share
FROM (SELECT health_status, $location_or_empty FROM device_info)
GROUP BY ROLLUP (country, region, city)
