-- Ledger stage of every run and loan with the payments known then and now; rows where the two differ.
WITH runs AS (SELECT calculation_date, max(calculated_at) AS calculated_at FROM ecl_results GROUP BY 1),
loans AS (SELECT DISTINCT calculation_date, calculated_at, loan_id FROM ecl_results JOIN runs USING (calculation_date, calculated_at)),
known AS (
  SELECT l.*, p.payment_date, p.days_past_due AS dpd, p.loaded_at > l.calculated_at AS late
  FROM loans l JOIN (SELECT DISTINCT * FROM payment_history) p
    ON p.loan_id = l.loan_id AND p.payment_date < l.calculation_date + INTERVAL 1 DAY),
both_views AS (SELECT *, 'now' AS seen FROM known UNION ALL SELECT *, 'run' FROM known WHERE NOT late),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seen, calculation_date, loan_id ORDER BY payment_date DESC, dpd DESC NULLS LAST) AS place
  FROM both_views),
staged AS (
  SELECT seen, calculation_date, loan_id, count_if(late) AS n_late,
    CASE WHEN max(dpd) FILTER (place = 1 OR payment_date >= calculation_date - INTERVAL 12 MONTH) >= 90 THEN 3
         WHEN max(dpd) FILTER (place = 1) >= 30 THEN 2 ELSE 1 END AS stage
  FROM ranked GROUP BY ALL)
SELECT n.calculation_date, n.loan_id, coalesce(r.stage, 1) AS stage_at_run, n.stage AS stage_now, n.n_late
FROM (FROM staged WHERE seen = 'now') n LEFT JOIN (FROM staged WHERE seen = 'run') r USING (calculation_date, loan_id)
WHERE n.stage <> coalesce(r.stage, 1)
