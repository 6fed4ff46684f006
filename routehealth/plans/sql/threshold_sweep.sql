WITH totals AS (
    SELECT ip, seq, last_n, count(*) OVER recent AS n,
        sum(signal_strength) OVER recent AS strength, sum(signal_noise) OVER recent AS noise
    FROM (SELECT *, unnest([1, 3, 5]) AS last_n FROM readings)
    WINDOW recent AS (PARTITION BY last_n, ip ORDER BY seq ROWS last_n - 1 PRECEDING)
),
judged AS (
    SELECT *, strength < max_strength * n AND noise > min_noise * n AS bad
    FROM (
        SELECT *, unnest([60, 65, 70]) AS min_noise
        FROM (SELECT *, unnest([20, 25, 30]) AS max_strength FROM totals)
    )
),
counted AS (
    SELECT last_n, max_strength, min_noise, bad,
        NOT lag(bad, 1, false) OVER device AS was_fine, lead(seq) OVER device IS NULL AS is_last
    FROM judged
    WINDOW device AS (PARTITION BY last_n, max_strength, min_noise, ip ORDER BY seq)
),
settings AS (
    SELECT *, unnest([60, 65, 70]) AS min_noise
    FROM (SELECT *, unnest([20, 25, 30]) AS max_strength FROM (SELECT unnest([1, 3, 5]) AS last_n))
)
SELECT last_n, max_strength, min_noise, count(*) FILTER (bad) AS flagged_readings,
    count(*) FILTER (bad AND was_fine) AS alarms,
    count(*) FILTER (bad AND is_last) AS unhealthy_devices
FROM settings LEFT JOIN counted USING (last_n, max_strength, min_noise)
GROUP BY ALL
