-- Latest delivery per normalised scenario name with its probability weight.
WITH f AS (
  SELECT lower(trim(scenario_name)) AS scenario, *,
    row_number() OVER (PARTITION BY lower(trim(scenario_name)) ORDER BY published_at DESC) AS rn
  FROM scenario_feed WHERE lower(trim(scenario_name)) IN ('baseline', 'adverse', 'severely_adverse'))
SELECT scenario,
  CASE scenario WHEN 'baseline' THEN 0.60 WHEN 'adverse' THEN 0.30 ELSE 0.10 END::DOUBLE AS weight,
  CASE WHEN isnan(unemployment_rate) THEN NULL ELSE unemployment_rate END AS unemployment_rate,
  CASE WHEN isnan(gdp_growth_yoy) THEN NULL ELSE gdp_growth_yoy END AS gdp_growth_yoy,
  CASE WHEN isnan(policy_rate) THEN NULL ELSE policy_rate END AS policy_rate,
  CASE WHEN isnan(hpi_change_yoy) THEN NULL ELSE hpi_change_yoy END AS hpi_change_yoy,
  CASE WHEN isnan(wti_price) THEN NULL ELSE wti_price END AS wti_price,
  published_at
FROM f WHERE rn = 1
