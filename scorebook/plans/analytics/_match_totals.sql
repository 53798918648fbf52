-- The total runs of each match that has both a header and deliveries.
SELECT match_id, match_date, match_type, sum(runs_total)::BIGINT AS total_runs
FROM match_headers JOIN deliveries USING (match_id)
GROUP BY ALL
