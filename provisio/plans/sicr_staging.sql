-- Ledger stage of every loan and run, with stage 2 also where its PD has more than doubled since its first one.
WITH last_run AS (SELECT calculation_date, max(calculated_at) AS calculated_at FROM ecl_results GROUP BY 1),
r AS (SELECT DISTINCT ON (loan_id, calculation_date) loan_id, calculation_date AS d, CASE WHEN NOT isnan(pd_12m) THEN pd_12m END AS pd
  FROM ecl_results e JOIN last_run USING (calculation_date, calculated_at)),
first_pd AS (SELECT DISTINCT ON (loan_id) loan_id, d AS first_d, pd AS pd0 FROM r WHERE pd IS NOT NULL ORDER BY loan_id, d),
p AS (SELECT DISTINCT ON (payment_id) * FROM payment_history),
j AS (SELECT r.loan_id, r.d, p.payment_date AS t, p.days_past_due AS dpd, max(p.payment_date) OVER (PARTITION BY r.loan_id, r.d) AS last_t
  FROM r JOIN p ON p.loan_id = r.loan_id AND p.payment_date < r.d + 1),
s AS (SELECT loan_id, d, coalesce(max(dpd) FILTER (WHERE t = last_t), 0) AS cur, coalesce(max(dpd) FILTER (WHERE t >= d - INTERVAL 12 MONTH), 0) AS m12
  FROM j GROUP BY 1, 2),
a AS (SELECT r.loan_id, r.d, CASE WHEN first_d <= r.d THEN pd0 END AS pd0, pd, coalesce(cur, 0) AS cur, coalesce(m12, 0) AS m12
  FROM r LEFT JOIN first_pd USING (loan_id) LEFT JOIN s ON s.loan_id = r.loan_id AND s.d = r.d)
SELECT d AS calculation_date, loan_id, pd0 AS pd_origination, pd AS pd_current, coalesce(pd > 2 * pd0, false) AS sicr,
  CASE WHEN cur >= 90 OR m12 >= 90 THEN 3 WHEN cur >= 30 OR coalesce(pd > 2 * pd0, false) THEN 2 ELSE 1 END::INTEGER AS stage
FROM a
