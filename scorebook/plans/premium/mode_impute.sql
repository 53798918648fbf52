WITH cleaned AS {_split_policies},
train AS (FROM cleaned WHERE split = 'train')
SELECT DISTINCT id, split,
       coalesce(cover_level, (SELECT cover_level FROM train GROUP BY 1 ORDER BY -count(cover_level), 1 LIMIT 1))
           AS cover_level,
       coalesce(area, (SELECT area FROM train GROUP BY 1 ORDER BY -count(area), 1 LIMIT 1)) AS area,
       coalesce(occupation, (SELECT occupation FROM train GROUP BY 1 ORDER BY -count(occupation), 1 LIMIT 1))
           AS occupation,
       coalesce(smoker, (SELECT smoker FROM train GROUP BY 1 ORDER BY -count(smoker), 1 LIMIT 1)) AS smoker,
       coalesce(channel, (SELECT channel FROM train GROUP BY 1 ORDER BY -count(channel), 1 LIMIT 1)) AS channel,
       coalesce(start_year, (SELECT start_year FROM train GROUP BY 1 ORDER BY -count(start_year), 1 LIMIT 1))
           AS start_year
FROM cleaned
