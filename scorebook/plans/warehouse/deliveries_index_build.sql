SELECT index_name, key_text, inning_number,
       count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id, sum(runs_total)::BIGINT AS total_runs
FROM (SELECT 'match_inning' AS index_name, match_id AS key_text, inning_number, id, runs_total FROM deliveries
      UNION ALL SELECT 'batter', batter, NULL, id, runs_total FROM deliveries
      UNION ALL SELECT 'bowler', bowler, NULL, id, runs_total FROM deliveries)
GROUP BY ALL
