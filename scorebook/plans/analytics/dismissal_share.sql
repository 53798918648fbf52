SELECT *, 100 * dismissals / sum(dismissals) OVER () AS share_pct
FROM (SELECT wicket_kind, count(wicket_kind) AS dismissals FROM deliveries GROUP BY ALL)
WHERE dismissals > 0
