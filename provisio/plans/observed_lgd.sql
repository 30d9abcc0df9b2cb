-- Observed loss of defaulted loans that closed, beside the LGD booked at default.
WITH last_run AS (SELECT calculation_date, max(calculated_at) AS calculated_at FROM ecl_results GROUP BY 1),
r AS (SELECT DISTINCT ON (loan_id, calculation_date) e.* FROM ecl_results e JOIN last_run USING (calculation_date, calculated_at)),
d AS (SELECT DISTINCT ON (loan_id) * FROM r WHERE stage = 3 ORDER BY loan_id, calculation_date),
c AS (SELECT DISTINCT ON (loan_id) * FROM loan_closures ORDER BY loan_id, recorded_at DESC, closure_id DESC)
SELECT d.loan_id, d.product_type, d.calculation_date AS default_date, c.reason, d.exposure_amount AS exposure_at_default, d.lgd AS booked_lgd,
  c.recovered_amount, date_diff('day', d.calculation_date, c.closed_on)::INTEGER AS days_to_close,
  CASE WHEN d.exposure_amount > 0 AND NOT isnan(d.exposure_amount) AND NOT isnan(c.recovered_amount)
    THEN greatest(0.0, least(1.0, 1 - c.recovered_amount / d.exposure_amount)) END AS observed_lgd
FROM d JOIN c USING (loan_id) WHERE c.closed_on >= d.calculation_date
