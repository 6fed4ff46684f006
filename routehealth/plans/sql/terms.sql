-- The terms that the other files build on, as common table expressions for DuckDB.
message_fields AS (
    SELECT seq, topic, sent_at, string_split(payload, '|') AS f FROM telemetry_messages
),
typed_messages AS (
    SELECT seq, topic, sent_at, f[1] AS ip, f[2] AS country, f[3] AS region, f[4] AS city,
        f[5] AS longitude, f[6] AS latitude, f[7] AS isp, f[8] AS org,
        if(regexp_full_match(f[9], $integer), try_cast(f[9] AS INTEGER), NULL) AS level,
        if(regexp_full_match(trim(f[10], $blank), $number),
            try_cast(trim(f[10], $blank) AS DECIMAL(12, 4)), NULL) AS signal_strength,
        if(regexp_full_match(trim(f[11], $blank), $number),
            try_cast(trim(f[11], $blank) AS DECIMAL(12, 4)), NULL) AS signal_noise
    FROM message_fields
),
readings AS (
    SELECT * FROM typed_messages
    WHERE length(ip) BETWEEN 1 AND 15 AND level IS NOT NULL
        AND signal_strength IS NOT NULL AND signal_noise IS NOT NULL
),
flagged AS (
    SELECT *,
        (count(*) OVER recent)::INTEGER AS reading_count,
        avg(signal_strength) OVER recent AS avg_strength,
        avg(signal_noise) OVER recent AS avg_noise,
        (sum(signal_strength) OVER recent < 25 * count(*) OVER recent
            AND sum(signal_noise) OVER recent > 65 * count(*) OVER recent)::INTEGER AS flag
    FROM readings
    WINDOW recent AS (PARTITION BY ip ORDER BY seq ROWS 2 PRECEDING)
),
last_readings AS (
    SELECT * FROM flagged QUALIFY row_number() OVER (PARTITION BY ip ORDER BY seq DESC) = 1
),
episodes AS (
    SELECT ip, min(seq) AS start_seq, first(sent_at ORDER BY seq) AS started_at,
        count(*) AS readings, min(signal_strength) AS min_strength,
        last(next_seq ORDER BY seq) AS recovered_seq, last(next_at ORDER BY seq) AS recovered_at
    FROM (
        SELECT *, sum(1 - flag) OVER feed AS healthy_so_far,
            lead(seq) OVER feed AS next_seq, lead(sent_at) OVER feed AS next_at
        FROM flagged
        WINDOW feed AS (PARTITION BY ip ORDER BY seq)
    )
    WHERE flag = 1
    GROUP BY ip, healthy_so_far
),
placed_devices AS (
    SELECT * FROM (
        SELECT ip, isp, health_status,
            try_cast(trim(longitude, $blank) AS DOUBLE) AS lon,
            try_cast(trim(latitude, $blank) AS DOUBLE) AS lat
        FROM device_info
        WHERE regexp_full_match(trim(longitude, $blank), $number)
            AND regexp_full_match(trim(latitude, $blank), $number)
    )
    WHERE abs(lon) <= 180 AND abs(lat) <= 90
),
entered AS (
    SELECT DISTINCT request_id, trim(typed, $blank) AS ip
    FROM (SELECT request_id, unnest(ips) AS typed FROM poi_requests)
    WHERE trim(typed, $blank) <> ''
),
traces AS (
    SELECT *,
        if(json_type(request, '$$.hosts[0].host') = 'VARCHAR',
            nullif(json_extract_string(request, '$$.hosts[0].host'), ''), NULL) AS host
    FROM (
        SELECT DISTINCT *, if(json_valid(request_json), request_json, NULL) AS request
        FROM trace_captures
    )
),
trace_lines AS (
    SELECT *, regexp_matches(line, '\([^)]*\)') AND regexp_matches(line, '[0-9.]+ ms') AS is_hop
    FROM (
        SELECT trace_id, iteration, started_at, unnest(lines) AS line,
            generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split(trace_text, chr(10)) AS lines FROM traces)
    )
),
trace_hops AS (
    SELECT *, if(regexp_full_match(digits, $number) AND isfinite(try_cast(digits AS DOUBLE)),
        try_cast(digits AS DOUBLE), NULL) AS rtt_ms
    FROM (
        SELECT trace_id, iteration, started_at, line_no,
            (row_number() OVER (PARTITION BY trace_id ORDER BY line_no))::INTEGER AS level,
            replace(regexp_extract(line, '\(([^)]*)\)', 1), '(', '') AS ip,
            if(ip = '192.168.0.1', 'localhost', ip) AS named_ip,
            regexp_extract(line, '[0-9.]+ ms') AS response_time,
            regexp_extract(line, '([0-9.]+) ms', 1) AS digits
        FROM trace_lines
        WHERE is_hop
    )
),
trace_paths AS (
    SELECT trace_id, collector_id, t.started_at, list(ip ORDER BY level) AS hops,
        translate(t.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM traces t JOIN trace_hops USING (trace_id)
    WHERE t.host IS NOT NULL
    GROUP BY ALL
),
latest_answers AS (
    SELECT ip, fetched_at, if(json_valid(body), body, NULL) AS body
    FROM geo_responses
    QUALIFY row_number() OVER (
        PARTITION BY ip ORDER BY fetched_at DESC, geo_responses.body DESC NULLS LAST) = 1
),
answer_values AS (
    SELECT ip, fetched_at, list_transform(
        ['country', 'region', 'city', 'lon', 'lat', 'isp', 'org'],
        lambda k: CASE
            WHEN json_type(body, '$$.' || k) = 'VARCHAR'
                THEN trim(json_extract_string(body, '$$.' || k), $blank)
            WHEN json_type(body, '$$.' || k) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN regexp_extract(body, '"' || k || '"\s*:\s*([-+.0-9eE]+)', 1)
        END) AS v
    FROM latest_answers
),
locations AS (
    SELECT ip, v[1] AS country, v[2] AS region, v[3] AS city, v[4] AS longitude,
        v[5] AS latitude, v[6] AS isp, v[7] AS org
    FROM answer_values
    WHERE list_count(v) = 7
),
located_hops AS (
    SELECT h.*, $location_or_empty FROM trace_hops h LEFT JOIN locations USING (ip)
),
logged_hops AS (
    SELECT *,
        (count(*) FILTER (level = 1) OVER (PARTITION BY file_id ORDER BY line_no))::INTEGER
            AS route_no
    FROM (
        SELECT file_id, line_no,
            if(regexp_full_match(f[1], $integer), try_cast(f[1] AS INTEGER), NULL) AS iteration,
            if(regexp_full_match(f[2], $integer), try_cast(f[2] AS INTEGER), NULL) AS level,
            f[3] AS ip, f[4] AS response_time,
            if(regexp_full_match(f[4], $number || ' ms') AND isfinite(try_cast(f[4][:-4] AS DOUBLE)),
                try_cast(f[4][:-4] AS DOUBLE), NULL) AS rtt_ms,
            f[5] AS country, f[6] AS region, f[7] AS city, f[8] AS longitude, f[9] AS latitude,
            f[10] AS isp, f[11] AS org
        FROM (
            SELECT *, list_transform(string_split(line_text, '|'), lambda x: trim(x, $blank)) AS f
            FROM hop_log_lines
        )
        WHERE len(f) >= 11
    )
    WHERE level IS NOT NULL
),
link_delays AS (
    SELECT from_ip, to_ip, count(*) AS samples, list(delay ORDER BY delay) AS delays
    FROM (
        SELECT lag(ip) OVER trace AS from_ip, ip AS to_ip, rtt_ms - lag(rtt_ms) OVER trace AS delay
        FROM logged_hops
        WINDOW trace AS (PARTITION BY file_id, route_no ORDER BY line_no)
    )
    WHERE from_ip <> to_ip AND delay IS NOT NULL
    GROUP BY ALL
),
node_rows AS (
    SELECT * FROM (
        SELECT file_id, f[1] AS ip, f[2] AS country, f[3] AS region, f[4] AS city,
            f[5] AS longitude, f[6] AS latitude, f[7] AS isp, f[8] AS org,
            if(regexp_full_match(f[9], $integer), try_cast(f[9] AS INTEGER), NULL) AS level
        FROM (
            SELECT *, list_transform(string_split(line_text, '|'), lambda x: trim(x, $blank)) AS f
            FROM node_lines
        )
    )
    WHERE level IS NOT NULL
),
stored_routes AS (
    SELECT *, list_filter(string_split(topology, '|'), lambda x: x <> '') AS hops
    FROM device_topology
    WHERE len(hops) > 0
),
stored_hops AS (
    SELECT *, hops[level + 1] AS next_ip
    FROM (
        SELECT *, unnest(hops) AS ip, generate_subscripts(hops, 1)::INTEGER AS level
        FROM stored_routes
    )
),
stored_nodes AS (SELECT DISTINCT ip FROM stored_hops),
stored_links AS (
    SELECT ip AS from_ip, next_ip AS to_ip, count(DISTINCT topology) AS routes
    FROM stored_hops
    WHERE ip <> next_ip
    GROUP BY ALL
),
traced_routes AS (
    SELECT *, list_filter(string_split(topology, '|'), lambda x: x <> '') AS hops
    FROM route_lines
    WHERE len(hops) > 0
),
traced_hops AS (
    SELECT *, hops[level + 1] AS next_ip
    FROM (
        SELECT *, unnest(hops) AS ip, generate_subscripts(hops, 1)::INTEGER AS level
        FROM traced_routes
    )
),
traced_links AS (
    SELECT ip AS from_ip, next_ip AS to_ip, count(*) AS traversals,
        count(DISTINCT topology) AS routes, min(level) AS min_level
    FROM traced_hops
    WHERE ip <> next_ip
    GROUP BY ALL
),
usable AS (
    SELECT * RENAME (equip_stats_dtm_gmt AS polled_at) FROM (
        SELECT * REPLACE (
            try_strptime(
                equip_stats_dtm_gmt[:6] || '20' || equip_stats_dtm_gmt[7:], '%m/%d/%Y %H:%M'
            ) AS equip_stats_dtm_gmt,
            if(isfinite(equip_stats_snr_val), equip_stats_snr_val, NULL) AS equip_stats_snr_val,
            if(isfinite(equip_stats_tx_val), equip_stats_tx_val, NULL) AS equip_stats_tx_val,
            if(isfinite(equip_stats_rx_val), equip_stats_rx_val, NULL) AS equip_stats_rx_val,
            if(isfinite(cm_icfr), cm_icfr, NULL) AS cm_icfr,
            if(isfinite(upstrm_chnl_bandwidth), upstrm_chnl_bandwidth, NULL)
                AS upstrm_chnl_bandwidth,
            if(isfinite(pre_eq_tap_9), pre_eq_tap_9, NULL) AS pre_eq_tap_9,
            if(isfinite(pre_eq_tap_10), pre_eq_tap_10, NULL) AS pre_eq_tap_10
        )
        FROM equipment_readings
        WHERE equip_addr <> ''
            AND regexp_full_match(equip_stats_dtm_gmt, '\d\d/\d\d/\d\d ([01]\d|2[0-3]):\d\d')
    )
    WHERE equip_stats_dtm_gmt IS NOT NULL
),
polls AS (
    SELECT *, equip_stats_snr_val AS snr FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY equip_addr, polled_at
        ORDER BY equip_stats_snr_val, site_id, acct_nbr, svc_catg_code, svc_ocurnc, actv_flag,
            hse_id, hse_nbr, node, equip_stats_tx_val, equip_stats_rx_val, serl_nbr, cmts_name,
            equip_stats_t3_val, port_type, item_nbr, equip_stats_fec_val, cm_icfr, ripples,
            upstrm_chnl_bandwidth, pre_eq_tap_9, pre_eq_tap_10, if_index) = 1
),
latest_polls AS (
    SELECT * FROM polls
    QUALIFY row_number() OVER (PARTITION BY equip_addr ORDER BY polled_at DESC) = 1
),
chains AS (
    SELECT device_id AS start_id, 0 AS steps, device_id, next_device_id, [device_id] AS walked
    FROM plant_devices
    UNION ALL
    SELECT start_id, steps + 1, d.device_id, d.next_device_id, list_append(walked, d.device_id)
    FROM chains c JOIN plant_devices d ON d.device_id = c.next_device_id
    WHERE NOT list_contains(walked, d.device_id)
),
served AS (
    SELECT c.device_id, count(*) AS modems, count(snr) AS measured,
        count(*) FILTER (snr < 25) AS weak, min(snr) AS min_snr
    FROM latest_polls
    JOIN (SELECT hse_id, min(device_id) AS start_id FROM plant_devices GROUP BY ALL) USING (hse_id)
    JOIN chains c USING (start_id)
    GROUP BY ALL
)
