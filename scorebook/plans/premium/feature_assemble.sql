WITH flags AS (
    SELECT id,
           flatten(list(indicators ORDER BY list_position(
               ['cover_level', 'area', 'occupation', 'smoker', 'channel', 'start_year'], feature))) AS indicators
    FROM {one_hot_encode}
    GROUP BY id
),
scaled AS (SELECT id, split, list_value(*COLUMNS(* EXCLUDE (id, split))) AS numbers FROM {minmax_scale})
SELECT id, split, [x FOR x IN numbers IF x IS NOT NULL] || indicators::DOUBLE[] AS features, premium_amount
FROM scaled
JOIN flags USING (id)
JOIN (SELECT DISTINCT id, premium_amount FROM policies) USING (id)
