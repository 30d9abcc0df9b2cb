-- Model-rule payment features per loan at 2025-06-30.
WITH p AS (
  SELECT DISTINCT * FROM payment_history WHERE payment_date < TIMESTAMP '2025-07-01'),
a AS (
  SELECT loan_id, max(days_past_due) AS max_dpd, avg(days_past_due) AS mean_dpd,
    stddev_samp(days_past_due) AS std_dpd,
    count(*) FILTER (WHERE days_past_due > 0) AS n0, count(*) FILTER (WHERE days_past_due > 30) AS n30,
    count(*) FILTER (WHERE days_past_due > 60) AS n60, count(*) FILTER (WHERE days_past_due > 90) AS n90,
    count(*) AS n_payments,
    max(days_past_due) FILTER (WHERE payment_date >= TIMESTAMP '2025-03-01') AS m3,
    max(days_past_due) FILTER (WHERE payment_date >= TIMESTAMP '2024-12-01') AS m6,
    max(days_past_due) FILTER (WHERE payment_date >= TIMESTAMP '2024-06-01') AS m12
  FROM p GROUP BY loan_id)
SELECT l.loan_id, a.max_dpd::INTEGER AS max_dpd, a.mean_dpd, a.std_dpd, a.max_dpd::INTEGER AS current_dpd,
  coalesce(a.n0, 0)::BIGINT AS n_dpd_gt0, coalesce(a.n30, 0)::BIGINT AS n_dpd_gt30,
  coalesce(a.n60, 0)::BIGINT AS n_dpd_gt60, coalesce(a.n90, 0)::BIGINT AS n_dpd_gt90,
  coalesce(a.n_payments, 0)::BIGINT AS n_payments,
  a.m3::INTEGER AS max_dpd_3m, a.m6::INTEGER AS max_dpd_6m, a.m12::INTEGER AS max_dpd_12m,
  CASE WHEN a.max_dpd IS NULL OR a.max_dpd = 0 THEN 1.0 WHEN a.max_dpd <= 30 THEN 0.8
       WHEN a.max_dpd <= 60 THEN 0.5 ELSE 0.2 END AS perf_ratio
FROM loan_book l LEFT JOIN a USING (loan_id)
