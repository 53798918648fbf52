SELECT *, year(start_time)::INT AS start_year
FROM (
    SELECT DISTINCT id,
           CASE WHEN policy_start_date SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?'
                 AND policy_start_date >= '0001'
                THEN try_cast(policy_start_date AS TIMESTAMP) END AS start_time
    FROM policies
)
