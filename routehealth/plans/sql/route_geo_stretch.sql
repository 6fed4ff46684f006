WITH points AS (
    SELECT file_id, route_no, line_no,
        try_cast(longitude AS DOUBLE) AS east, try_cast(latitude AS DOUBLE) AS north
    FROM logged_hops
    WHERE regexp_full_match(longitude, $number) AND regexp_full_match(latitude, $number)
),
vectors AS (
    SELECT file_id, route_no, list([
        cos(radians(north)) * cos(radians(east)),
        cos(radians(north)) * sin(radians(east)),
        sin(radians(north))
    ] ORDER BY line_no) AS v
    FROM points
    WHERE abs(east) <= 180 AND abs(north) <= 90
    GROUP BY ALL
)
SELECT file_id, route_no, coalesce(len(v), 0)::INTEGER AS located_hops,
    list_sum(list_transform(range(1, len(v)),
        lambda n: 2 * 6371 * asin(least(1, list_distance(v[n], v[n + 1]) / 2)))) AS path_km,
    if(len(v) > 1, 2 * 6371 * asin(least(1, list_distance(v[1], v[-1]) / 2)), NULL) AS direct_km,
    if(direct_km >= 1, path_km / direct_km, NULL) AS stretch
FROM (SELECT DISTINCT file_id, route_no FROM logged_hops) LEFT JOIN vectors USING (file_id, route_no)
