-- Whole-number arithmetic gives the mean in ten-thousandths, with halves going away from zero.
SELECT match_type,
       (sign(sum(total_runs)) * ((20000 * abs(sum(total_runs)) + count(*)) // (2 * count(*))) * 0.0001)
           ::DECIMAL(24, 4) AS avg_runs_per_match
FROM {_match_totals}
GROUP BY ALL
