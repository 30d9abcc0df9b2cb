-- Whole-row duplicate groups of the payment records with their number of copies.
SELECT payment_id, loan_id, payment_date, scheduled_amount, actual_amount, days_past_due, loaded_at,
  count(*)::BIGINT AS n_copies
FROM payment_history
GROUP BY ALL
HAVING count(*) > 1
