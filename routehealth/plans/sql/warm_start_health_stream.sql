WITH everything AS (
    SELECT ip, seq, signal_strength, signal_noise FROM readings
    UNION ALL
    SELECT ip, NULL, signal_strength, signal_noise FROM device_info
    WHERE signal_strength IS NOT NULL AND signal_noise IS NOT NULL
),
judged AS (
    SELECT ip, seq, avg(signal_strength) OVER recent AS avg_strength,
        avg(signal_noise) OVER recent AS avg_noise,
        (sum(signal_strength) OVER recent < 25 * count(*) OVER recent
            AND sum(signal_noise) OVER recent > 65 * count(*) OVER recent)::INTEGER AS health_status
    FROM everything
    WINDOW recent AS (PARTITION BY ip ORDER BY seq NULLS FIRST ROWS 2 PRECEDING)
)
SELECT ip, avg_strength, avg_noise, health_status,
    count(seq) FILTER (health_status = 1) OVER (PARTITION BY ip) AS flagged_readings
FROM judged
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY seq DESC NULLS LAST) = 1
