SELECT DISTINCT id, split,
       coalesce(COLUMNS(* EXCLUDE (id, split)), median(COLUMNS(* EXCLUDE (id, split))) FILTER (split = 'train') OVER ())
FROM (
    SELECT id, split, age, annual_income, dependants, health_score, prior_claims, credit_score, admin_fee
    FROM {_split_policies}
)
