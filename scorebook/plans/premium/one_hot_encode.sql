WITH cells AS (
    FROM (SELECT * REPLACE (start_year::VARCHAR AS start_year) FROM {mode_impute})
    UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (id, split))))
),
known AS (
    SELECT feature,
           list(category ORDER BY CASE feature WHEN 'start_year' THEN category::INT END, category) AS categories
    FROM (SELECT DISTINCT feature, category FROM cells WHERE split = 'train' AND category IS NOT NULL)
    GROUP BY feature
)
SELECT id, feature, category, coalesce([(one = category)::INT FOR one IN categories], []) AS indicators
FROM cells LEFT JOIN known USING (feature)
