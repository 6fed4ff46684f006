SELECT ip, fetched_at, locations.ip IS NOT NULL AS located, $location_or_empty
FROM latest_answers LEFT JOIN locations USING (ip)
