WITH shifted AS (
    SELECT id, split,
           COLUMNS(* EXCLUDE (id, split)) - min(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER ()
    FROM {median_impute}
)
SELECT id, split,
       COLUMNS(* EXCLUDE (id, split))
           / coalesce(nullif(max(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER (), 0), 1)
FROM shifted
