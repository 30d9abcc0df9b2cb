-- Every version of every payment with the time for which it was the valid one.
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payment_history)
SELECT payment_id, loan_id, payment_date, scheduled_amount, actual_amount, days_past_due,
  (row_number() OVER w)::INTEGER AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM p WINDOW w AS (PARTITION BY loan_id, payment_date ORDER BY loaded_at, payment_id)
