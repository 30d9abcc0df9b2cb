-- Actual payment amount filled by delinquency, one row per input row.
SELECT payment_id, loan_id, payment_date,
  coalesce(actual_amount, scheduled_amount * CASE WHEN days_past_due IS NULL THEN NULL
    WHEN days_past_due = 0 THEN 1.0 WHEN days_past_due <= 30 THEN 0.5 WHEN days_past_due <= 60 THEN 0.2
    ELSE 0.0 END) AS actual_amount_filled
FROM payment_history
