SELECT *, traversals / sum(traversals) OVER (PARTITION BY from_ip) AS out_share FROM traced_links
