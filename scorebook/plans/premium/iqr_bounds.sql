WITH labels AS (SELECT premium_amount FROM policies WHERE isfinite(premium_amount)),
fences AS (
    SELECT count(*) AS n_labels,
           quantile_cont(premium_amount, 0.25) AS q1,
           quantile_cont(premium_amount, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound,
           q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM labels
)
SELECT *, (SELECT count(*) FROM labels WHERE premium_amount NOT BETWEEN lower_bound AND upper_bound) AS n_outside
FROM fences
