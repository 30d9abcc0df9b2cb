-- Loan and payment-date pairs carrying more than one distinct record.
WITH d AS (SELECT DISTINCT * FROM payment_history)
SELECT loan_id, payment_date, count(*)::BIGINT AS n_rows, count(DISTINCT payment_id)::BIGINT AS n_payment_ids,
  min(days_past_due) AS min_dpd, max(days_past_due) AS max_dpd, max(loaded_at) AS last_loaded_at
FROM d GROUP BY loan_id, payment_date HAVING count(*) > 1
