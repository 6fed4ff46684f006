WITH ballots AS (
    SELECT ip, $location, count(*) AS votes FROM node_rows WHERE concat($location) <> '' GROUP BY ALL
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY ip) AS locations FROM ballots
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY votes DESC, $location) = 1
)
SELECT ip, $location_or_empty, sightings, coalesce(locations, 0) AS locations,
    coalesce(votes, 0) AS votes, min_level, max_level
FROM (
    SELECT ip, count(*) AS sightings, min(level) AS min_level, max(level) AS max_level
    FROM node_rows
    GROUP BY ip
)
LEFT JOIN winners USING (ip)
