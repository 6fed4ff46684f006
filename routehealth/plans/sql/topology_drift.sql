SELECT from_ip, to_ip, 'new' AS status, routes
FROM traced_links ANTI JOIN stored_links USING (from_ip, to_ip)
UNION ALL
SELECT from_ip, to_ip,
    if(from_ip IN (SELECT from_ip FROM traced_links), 'bypassed', 'not_seen'), routes
FROM stored_links ANTI JOIN traced_links USING (from_ip, to_ip)
