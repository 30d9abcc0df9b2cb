-- Monthly mean of current daily and weekly observations per series and geography.
WITH m AS (
  SELECT series_code, geo, obs_date, frequency, CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
    row_number() OVER (PARTITION BY series_code, geo, obs_date
                       ORDER BY published_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
  FROM macro_series WHERE frequency IN ('D', 'W'))
SELECT series_code, geo, last_day(obs_date) AS month_end, avg(v) AS value, count(v)::BIGINT AS n_obs
FROM m WHERE rn = 1 AND v IS NOT NULL
GROUP BY 1, 2, 3
