SELECT ip, version, $location, min(seq) AS from_seq,
    lead(min(seq)) OVER (PARTITION BY ip ORDER BY version) AS to_seq, count(*) AS readings
FROM (
    SELECT *, (count(*) FILTER (moved) OVER (PARTITION BY ip ORDER BY seq))::INTEGER AS version
    FROM (
        SELECT *, [$location] IS DISTINCT FROM lag([$location]) OVER device AS moved
        FROM readings
        WINDOW device AS (PARTITION BY ip ORDER BY seq)
    )
)
GROUP BY ip, version, $location
