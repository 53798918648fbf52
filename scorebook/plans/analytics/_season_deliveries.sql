-- The deliveries of matches with a known format and date.
SELECT deliveries.*, match_type, year(match_date)::INT AS match_year
FROM deliveries JOIN match_headers USING (match_id)
WHERE match_type IS NOT NULL AND match_date IS NOT NULL
