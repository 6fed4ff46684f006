WITH clocked AS (
    SELECT *, coalesce(max(sent_at) OVER (ORDER BY seq), TIMESTAMP '1970-01-01') AS clock
    FROM readings
),
sessions AS (
    SELECT *, count(*) FILTER (was_idle) OVER (PARTITION BY ip ORDER BY seq) AS fresh_starts
    FROM (
        SELECT *, clock > lag(clock) OVER device + INTERVAL 60 SECOND AS was_idle
        FROM clocked
        WINDOW device AS (PARTITION BY ip ORDER BY seq)
    )
)
SELECT seq, ip, (count(*) OVER recent)::INTEGER AS reading_count,
    (sum(signal_strength) OVER recent < 25 * count(*) OVER recent
        AND sum(signal_noise) OVER recent > 65 * count(*) OVER recent)::INTEGER AS health_status
FROM sessions
WINDOW recent AS (PARTITION BY ip, fresh_starts ORDER BY seq ROWS 2 PRECEDING)
