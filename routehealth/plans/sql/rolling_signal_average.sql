SELECT seq, ip, reading_count, avg_strength, avg_noise, flag AS health_status FROM flagged
