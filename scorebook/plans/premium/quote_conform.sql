WITH requests AS (SELECT DISTINCT * FROM quote_requests),
typed AS (
    SELECT request_id,
           try_cast(regexp_extract(COLUMNS(['age', 'dependants', 'prior_claims']), '^ *([+-]?\d+) *$', 1) AS BIGINT),
           try_cast(regexp_extract(COLUMNS(['annual_income', 'health_score', 'credit_score', 'admin_fee']),
                                   '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE),
           CASE WHEN policy_start_date SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?'
                 AND policy_start_date >= '0001'
                THEN year(try_cast(policy_start_date AS TIMESTAMP))::INT END AS start_year
    FROM requests
)
SELECT request_id, typed.age, typed.annual_income, typed.dependants, typed.health_score, typed.prior_claims,
       typed.credit_score, typed.admin_fee, cover_level, area, occupation, smoker, channel, start_year,
       CASE WHEN typed.age IS NULL AND trim(raw.age, ' ') <> '' THEN 'age'
            WHEN typed.annual_income IS NULL AND trim(raw.annual_income, ' ') <> '' THEN 'annual_income'
            WHEN typed.dependants IS NULL AND trim(raw.dependants, ' ') <> '' THEN 'dependants'
            WHEN typed.health_score IS NULL AND trim(raw.health_score, ' ') <> '' THEN 'health_score'
            WHEN typed.prior_claims IS NULL AND trim(raw.prior_claims, ' ') <> '' THEN 'prior_claims'
            WHEN typed.credit_score IS NULL AND trim(raw.credit_score, ' ') <> '' THEN 'credit_score'
            WHEN typed.admin_fee IS NULL AND trim(raw.admin_fee, ' ') <> '' THEN 'admin_fee' END AS bad_column
FROM typed JOIN requests AS raw USING (request_id)
