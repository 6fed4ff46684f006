SELECT topic, count(*) AS messages, count(*) - count(ip) AS rejected,
    count(ip) - count(r.sent_at) AS untimed, count(r.sent_at) FILTER (delivery > 1) AS resent,
    count(*) FILTER (newest > r.sent_at + INTERVAL 60 SECOND) AS late
FROM telemetry_messages
LEFT JOIN (
    SELECT seq, ip, sent_at, max(sent_at) OVER (PARTITION BY topic ORDER BY seq) AS newest,
        row_number() OVER (PARTITION BY topic, sent_at, payload ORDER BY seq) AS delivery
    FROM readings JOIN (SELECT seq, payload FROM telemetry_messages) USING (seq)
) r USING (seq)
GROUP BY topic
