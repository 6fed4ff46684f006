SELECT topic, ip, count(*) AS readings,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_readings
FROM readings
GROUP BY topic, ip
QUALIFY count(*) * 1000 >= topic_readings
