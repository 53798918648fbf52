SELECT *, row_number() OVER (ORDER BY match_date NULLS LAST, match_id) AS place
FROM {_match_totals}
