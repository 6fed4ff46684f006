SELECT trace_id, h.level, seq, ip, rtt_ms, signal_strength, signal_noise
FROM trace_hops h JOIN readings USING (ip)
WHERE rtt_ms > 100 AND abs(epoch_us(sent_at) - epoch_us(started_at)) <= 60000000
