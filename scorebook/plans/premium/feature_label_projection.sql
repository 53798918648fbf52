SELECT * EXCLUDE (id)
FROM {iqr_filter}
ORDER BY id
LIMIT 5
