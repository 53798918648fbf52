SELECT match_type, count(*) AS match_count
FROM match_headers
GROUP BY ALL
