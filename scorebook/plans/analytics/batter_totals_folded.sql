-- strip_accents composes its result again, which makes no difference for names in Latin script.
SELECT lower(strip_accents(batter)) AS name_key,
       first(batter ORDER BY uses DESC, batter) AS batter,
       count(DISTINCT batter) AS spellings,
       sum(runs_batter)::BIGINT AS total_runs,
       count(DISTINCT match_id) AS matches_played
FROM (SELECT *, count(*) OVER (PARTITION BY batter) AS uses FROM deliveries WHERE batter IS NOT NULL)
GROUP BY name_key
