SELECT time_bucket(INTERVAL 2 SECOND, sent_at) - to_seconds(back) AS window_start, isp,
    count(*) AS readings, avg(signal_strength) AS avg_strength, avg(signal_noise) AS avg_noise,
    min(signal_strength) AS min_strength
FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM readings WHERE sent_at IS NOT NULL)
GROUP BY ALL
