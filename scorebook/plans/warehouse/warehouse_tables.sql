SELECT 'teams' AS table_name, count(*) AS n_rows FROM teams
UNION ALL SELECT 'match_headers', count(*) FROM match_headers
UNION ALL SELECT 'innings', count(*) FROM innings
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
