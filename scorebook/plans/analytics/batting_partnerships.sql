SELECT match_id, inning_number, stand_no,
       count(*) AS balls,
       sum(runs_total)::BIGINT AS runs,
       last(score ORDER BY id)::BIGINT AS team_score,
       last(wicket_kind ORDER BY id) IS NULL AS unbroken,
       last(CASE WHEN wicket_kind IS NOT NULL THEN player_out END ORDER BY id) AS player_out
FROM (
    SELECT *,
           (1 + count(wicket_kind) OVER so_far - (wicket_kind IS NOT NULL)::INT)::INT AS stand_no,
           sum(runs_total) OVER so_far AS score
    FROM {_repaired_deliveries}
    WINDOW so_far AS (PARTITION BY match_id, inning_number ORDER BY id)
)
GROUP BY match_id, inning_number, stand_no
