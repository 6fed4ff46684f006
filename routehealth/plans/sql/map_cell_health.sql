SELECT cell_degrees, (floor(floor(lon) / cell_degrees) * cell_degrees)::INTEGER AS west,
    (floor(floor(lat) / cell_degrees) * cell_degrees)::INTEGER AS south, count(*) AS devices,
    count(*) FILTER (health_status = 1) AS unhealthy, count(DISTINCT nullif(isp, '')) AS isps
FROM (SELECT *, unnest([1, 10]) AS cell_degrees FROM placed_devices)
GROUP BY ALL
