-- Missing count and rate of every loan master column (NaN counts as missing).
WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE loan_id IS NULL) AS loan_id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
  count(*) FILTER (WHERE origination_date IS NULL) AS origination_date,
  count(*) FILTER (WHERE product_type IS NULL) AS product_type, count(*) FILTER (WHERE province IS NULL) AS province,
  count(*) FILTER (WHERE original_amount IS NULL OR isnan(original_amount)) AS original_amount,
  count(*) FILTER (WHERE interest_rate IS NULL OR isnan(interest_rate)) AS interest_rate,
  count(*) FILTER (WHERE credit_score IS NULL) AS credit_score,
  count(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) AS annual_income,
  count(*) FILTER (WHERE loan_to_value IS NULL OR isnan(loan_to_value)) AS loan_to_value,
  count(*) FILTER (WHERE default_flag IS NULL) AS default_flag, count(*) FILTER (WHERE created_at IS NULL) AS created_at,
  count(*) FILTER (WHERE updated_at IS NULL) AS updated_at FROM loan_book)
SELECT column_name, n_missing::BIGINT AS n_missing, n::BIGINT AS n_total, n_missing / n AS missing_rate
FROM c UNPIVOT (n_missing FOR column_name IN (loan_id, customer_id, origination_date, product_type, province,
  original_amount, interest_rate, credit_score, annual_income, loan_to_value, default_flag, created_at, updated_at))
