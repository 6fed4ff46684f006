SELECT from_ip, to_ip, count(*) AS shared_outages,
    count(*) FILTER (a.start_seq < b.start_seq) AS from_first
FROM stored_links JOIN episodes a ON a.ip = from_ip JOIN episodes b ON b.ip = to_ip
WHERE coalesce(a.start_seq < b.recovered_seq, true) AND coalesce(b.start_seq < a.recovered_seq, true)
GROUP BY ALL
