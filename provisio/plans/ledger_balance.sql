-- Balance after scheduled payments to 2025-06-30 and completed months on book.
WITH p AS (SELECT DISTINCT * FROM payment_history WHERE payment_date < TIMESTAMP '2025-07-01'),
a AS (SELECT loan_id, sum(scheduled_amount) AS paid FROM p GROUP BY loan_id)
SELECT l.loan_id,
  CASE WHEN a.loan_id IS NULL THEN NULL ELSE greatest(0.0, l.original_amount - a.paid) END AS current_balance,
  CASE WHEN a.loan_id IS NULL THEN NULL ELSE
    ((2025 * 12 + 6) - (year(l.origination_date) * 12 + month(l.origination_date))
     - CASE WHEN (2025 * 12 + 6) - (year(l.origination_date) * 12 + month(l.origination_date)) > 0
             AND (30 < day(l.origination_date)
                  OR (30 = day(l.origination_date) AND l.origination_date::TIME > TIME '00:00:00'))
            THEN 1 ELSE 0 END)::INTEGER END AS months_on_book
FROM loan_book l LEFT JOIN a USING (loan_id)
