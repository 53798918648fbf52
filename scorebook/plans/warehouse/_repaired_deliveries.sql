-- The deliveries without reloaded copies.
SELECT *
FROM deliveries
WHERE overs IS NULL OR ball IS NULL
   OR id IN (SELECT first_id FROM (SELECT * EXCLUDE (id), min(id) AS first_id FROM deliveries GROUP BY ALL))
