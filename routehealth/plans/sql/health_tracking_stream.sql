SELECT seq, ip, avg_strength, string_agg(signal_strength::VARCHAR, '|') OVER recent AS strengths,
    avg_noise, string_agg(signal_noise::VARCHAR, '|') OVER recent AS noises, flag AS health_status
FROM flagged
WINDOW recent AS (PARTITION BY ip ORDER BY seq ROWS 2 PRECEDING)
