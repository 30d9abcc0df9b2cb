-- Balance and latest booked ECL per canonical product.
WITH paid AS (
  SELECT loan_id, sum(scheduled_amount) AS paid
  FROM (SELECT DISTINCT * FROM payment_history WHERE payment_date < TIMESTAMP '2025-07-01') GROUP BY loan_id),
booked AS (
  SELECT DISTINCT loan_id, CASE WHEN NOT isnan(pd_12m) THEN pd_12m END AS pd_12m, CASE WHEN NOT isnan(lgd) THEN lgd END AS lgd,
    CASE WHEN NOT isnan(ecl_12m) THEN ecl_12m END AS ecl_12m, CASE WHEN NOT isnan(ecl_lifetime) THEN ecl_lifetime END AS ecl_lifetime
  FROM ecl_results
  WHERE (calculation_date, calculated_at) = (SELECT (calculation_date, calculated_at) FROM ecl_results ORDER BY 1 DESC LIMIT 1)),
rows AS (
  SELECT *, greatest(0.0, original_amount - paid) AS balance,
  CASE upper(regexp_replace(product_type, '\s', '', 'g'))
    WHEN 'MORTGAGE' THEN 'MORTGAGE' WHEN 'MORT' THEN 'MORTGAGE' WHEN 'MTG' THEN 'MORTGAGE'
    WHEN 'CREDITCARD' THEN 'CREDIT_CARD' WHEN 'CC' THEN 'CREDIT_CARD' WHEN 'CARD' THEN 'CREDIT_CARD'
    WHEN 'CREDIT_CARD' THEN 'CREDIT_CARD'
    WHEN 'AUTO' THEN 'AUTO_LOAN' WHEN 'AUTOLOAN' THEN 'AUTO_LOAN' WHEN 'CAR' THEN 'AUTO_LOAN'
    WHEN 'VEHICLE' THEN 'AUTO_LOAN' WHEN 'AUTO_LOAN' THEN 'AUTO_LOAN'
    WHEN 'PERSONAL' THEN 'PERSONAL_LOAN' WHEN 'PERSONALLOAN' THEN 'PERSONAL_LOAN' WHEN 'PERS' THEN 'PERSONAL_LOAN'
    WHEN 'PL' THEN 'PERSONAL_LOAN' WHEN 'PERSONAL_LOAN' THEN 'PERSONAL_LOAN'
    WHEN 'HELOC' THEN 'HELOC' WHEN 'LOC' THEN 'HELOC' WHEN 'LINEOFCREDIT' THEN 'HELOC'
    ELSE 'OTHER' END AS product
  FROM loan_book LEFT JOIN (SELECT loan_id, paid FROM paid) USING (loan_id) LEFT JOIN booked USING (loan_id))
SELECT product, count(*) AS loan_count, sum(CASE WHEN paid IS NOT NULL THEN balance END) AS total_exposure,
  avg(pd_12m) AS avg_pd_12m, avg(lgd) AS avg_lgd, sum(ecl_12m) AS total_ecl_12m, sum(ecl_lifetime) AS total_ecl_lifetime,
  sum(ecl_12m) / nullif(sum(CASE WHEN paid IS NOT NULL THEN balance END), 0) AS ecl_coverage_12m,
  sum(ecl_lifetime) / nullif(sum(CASE WHEN paid IS NOT NULL THEN balance END), 0) AS ecl_coverage_lifetime
FROM rows GROUP BY product
