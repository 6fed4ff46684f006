SELECT from_ip, to_ip, samples, delays[(samples + 1) // 2] AS median_ms,
    delays[(95 * samples + 99) // 100] AS p95_ms, delays[samples] AS max_ms
FROM link_delays
