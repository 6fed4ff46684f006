SELECT equip_addr, count(*) AS polls,
    if(abs(regr_slope(snr, age)) < 0.000001, 0, regr_slope(snr, age)) AS slope_per_day,
    regr_intercept(snr, age) AS fitted_snr
FROM (
    SELECT equip_addr, snr,
        (epoch(polled_at) - epoch(max(polled_at) OVER (PARTITION BY equip_addr))) / 86400 AS age
    FROM polls
    WHERE snr IS NOT NULL
)
GROUP BY equip_addr
HAVING count(*) >= 3
