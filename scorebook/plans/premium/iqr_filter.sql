SELECT id, age,
       CASE WHEN isfinite(annual_income) THEN annual_income END AS annual_income,
       dependants,
       CASE WHEN isfinite(health_score) THEN health_score END AS health_score,
       prior_claims,
       CASE WHEN isfinite(credit_score) THEN credit_score END AS credit_score,
       CASE WHEN isfinite(admin_fee) THEN admin_fee END AS admin_fee,
       cover_level, area, occupation, smoker, channel, start_year, premium_amount
FROM policies
JOIN {policy_year} USING (id)
JOIN {iqr_bounds} ON isfinite(premium_amount) AND premium_amount BETWEEN lower_bound AND upper_bound
