SELECT *, if(recovered_at < started_at, 0, (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6)
    AS duration_seconds
FROM episodes
