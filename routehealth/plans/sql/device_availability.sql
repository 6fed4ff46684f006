SELECT ip, coalesce(sum(span), 0) / 1e6 AS observed_seconds,
    coalesce(sum(span) FILTER (flag = 0), 0) / 1e6 AS healthy_seconds,
    healthy_seconds / nullif(observed_seconds, 0) AS availability
FROM (SELECT DISTINCT ip FROM readings)
LEFT JOIN (
    SELECT ip, flag, least(60000000, coalesce(
        epoch_us(lead(sent_at) OVER (PARTITION BY ip ORDER BY sent_at, seq)) - epoch_us(sent_at), 0
    )) AS span
    FROM flagged
    WHERE sent_at IS NOT NULL
) USING (ip)
GROUP BY ip
