SELECT start_id AS device_id, status, if(status = 'cyclic', NULL, last_id) AS top_device_id,
    if(status = 'cyclic', NULL, steps) AS depth
FROM (
    SELECT start_id, steps, device_id AS last_id, CASE
        WHEN next_device_id IS NULL THEN 'rooted'
        WHEN list_contains(walked, next_device_id) THEN 'cyclic'
        ELSE 'dangling'
    END AS status
    FROM chains
    QUALIFY steps = max(steps) OVER (PARTITION BY start_id)
)
