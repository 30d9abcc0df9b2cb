-- Rows appended per payment month of a batch, nothing deduplicated.
SELECT date_trunc('month', payment_date)::DATE AS payment_month, count(*)::BIGINT AS rows_loaded,
  count(*) FILTER (WHERE days_past_due IS NULL)::BIGINT AS null_dpd,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM payment_history GROUP BY 1
