-- Loans that a month's run misses, doesn't know, or books before origination or after closing.
WITH last_run AS (SELECT calculation_date, max(calculated_at) AS calculated_at FROM ecl_results GROUP BY 1),
months AS (SELECT max(calculation_date) AS d FROM last_run GROUP BY date_trunc('month', calculation_date)),
r AS (SELECT DISTINCT ON (loan_id, calculation_date) e.* FROM ecl_results e JOIN last_run USING (calculation_date, calculated_at)
  WHERE calculation_date IN (SELECT d FROM months)),
c AS (SELECT DISTINCT ON (loan_id) * FROM loan_closures ORDER BY loan_id, recorded_at DESC, closure_id DESC)
SELECT d AS calculation_date, l.loan_id, 'MISSING' AS finding, NULL::DOUBLE AS exposure_amount
FROM loan_book l CROSS JOIN months LEFT JOIN c ON c.loan_id = l.loan_id
WHERE l.origination_date < d + 1 AND (c.closed_on IS NULL OR c.closed_on > d)
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.loan_id = l.loan_id AND r.calculation_date = d)
UNION ALL
SELECT calculation_date, loan_id, 'UNKNOWN', exposure_amount FROM r WHERE loan_id NOT IN (SELECT loan_id FROM loan_book)
UNION ALL
SELECT calculation_date, loan_id, 'EARLY', exposure_amount FROM r JOIN loan_book l USING (loan_id) WHERE l.origination_date >= calculation_date + 1
UNION ALL
SELECT calculation_date, loan_id, 'CLOSED', exposure_amount FROM r JOIN c USING (loan_id) WHERE c.closed_on <= calculation_date
