SELECT trace_id, level, named_ip AS ip, rtt_ms, reading_seq, health_status
FROM trace_hops
ASOF LEFT JOIN (
    SELECT ip AS sender, sent_at, max(seq) AS reading_seq, arg_max(flag, seq) AS health_status
    FROM flagged
    WHERE sent_at IS NOT NULL
    GROUP BY ALL
) ON named_ip = sender AND started_at >= sent_at
