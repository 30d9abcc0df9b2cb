-- PD and LGD stress multipliers of the latest delivery of each scenario.
WITH f AS (
  SELECT lower(trim(scenario_name)) AS scenario, unemployment_rate AS u, hpi_change_yoy AS h,
    row_number() OVER (PARTITION BY lower(trim(scenario_name)) ORDER BY published_at DESC) AS rn
  FROM scenario_feed WHERE lower(trim(scenario_name)) IN ('baseline', 'adverse', 'severely_adverse'))
SELECT scenario,
  CASE WHEN u IS NOT NULL THEN least(3.0, 1 + (u - 6.7) * CASE scenario WHEN 'baseline' THEN 0.0 WHEN 'adverse' THEN 0.10 ELSE 0.15 END) END::DOUBLE
    AS pd_mult,
  CASE WHEN h IS NOT NULL THEN least(2.0, 1 + abs(h) / 100 * CASE scenario WHEN 'baseline' THEN 0.0 WHEN 'adverse' THEN 0.5 ELSE 0.7 END) END::DOUBLE
    AS lgd_mult
FROM f WHERE rn = 1
