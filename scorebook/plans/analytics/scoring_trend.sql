WITH seasons AS (
    SELECT match_type, match_year,
           count(DISTINCT match_id) AS n_matches,
           sum(runs_total) / count(DISTINCT match_id) AS runs_per_match,
           6 * avg(runs_total) AS run_rate,
           100 * avg((runs_batter IN (4, 6))::INT) AS boundary_pct
    FROM {_season_deliveries}
    GROUP BY match_type, match_year
)
SELECT season.*, season.run_rate - previous.run_rate AS run_rate_change
FROM seasons AS season
LEFT JOIN seasons AS previous
       ON previous.match_type = season.match_type AND previous.match_year = season.match_year - 1
