-- Imputed, clamped loan attributes with months on book and bands at 2025-06-30.
WITH c AS (
  SELECT loan_id,
    CASE upper(regexp_replace(product_type, '\s', '', 'g'))
      WHEN 'MORTGAGE' THEN 'MORTGAGE' WHEN 'MORT' THEN 'MORTGAGE' WHEN 'MTG' THEN 'MORTGAGE'
      WHEN 'CREDITCARD' THEN 'CREDIT_CARD' WHEN 'CC' THEN 'CREDIT_CARD' WHEN 'CARD' THEN 'CREDIT_CARD'
      WHEN 'CREDIT_CARD' THEN 'CREDIT_CARD'
      WHEN 'AUTO' THEN 'AUTO_LOAN' WHEN 'AUTOLOAN' THEN 'AUTO_LOAN' WHEN 'CAR' THEN 'AUTO_LOAN'
      WHEN 'VEHICLE' THEN 'AUTO_LOAN' WHEN 'AUTO_LOAN' THEN 'AUTO_LOAN'
      WHEN 'PERSONAL' THEN 'PERSONAL_LOAN' WHEN 'PERSONALLOAN' THEN 'PERSONAL_LOAN' WHEN 'PERS' THEN 'PERSONAL_LOAN'
      WHEN 'PL' THEN 'PERSONAL_LOAN' WHEN 'PERSONAL_LOAN' THEN 'PERSONAL_LOAN'
      WHEN 'HELOC' THEN 'HELOC' WHEN 'LOC' THEN 'HELOC' WHEN 'LINEOFCREDIT' THEN 'HELOC'
      ELSE 'OTHER' END AS product,
    greatest(300, least(900, coalesce(credit_score, 650)))::INTEGER AS score,
    coalesce(CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END, 65000.0) AS income,
    loan_to_value, interest_rate, origination_date
  FROM loan_book),
d AS (
  SELECT loan_id, product, score, income,
    greatest(0.0, least(1.0, coalesce(loan_to_value, CASE WHEN product = 'MORTGAGE' THEN 0.75 ELSE 0.5 END))) AS ltv,
    CASE WHEN interest_rate < 0 THEN 0.01 WHEN interest_rate > 0.5 THEN 0.5 ELSE interest_rate END AS rate,
    (12 * (2025 - year(origination_date)) + (6 - month(origination_date)))::INTEGER AS mob
  FROM c)
SELECT loan_id, product, score, income, ltv, rate, mob, mob / 12.0 AS yob,
  CASE WHEN income < 30000 THEN '1_LOW' WHEN income < 60000 THEN '2_MED_LOW' WHEN income < 100000 THEN '3_MEDIUM'
       WHEN income < 150000 THEN '4_MED_HIGH' ELSE '5_HIGH' END AS income_band,
  CASE WHEN score < 600 THEN '1_POOR' WHEN score < 650 THEN '2_FAIR' WHEN score < 700 THEN '3_GOOD'
       WHEN score < 750 THEN '4_VERY_GOOD' ELSE '5_EXCELLENT' END AS score_band,
  CASE WHEN ltv <= 0.6 THEN '1_LOW' WHEN ltv <= 0.8 THEN '2_MEDIUM' WHEN ltv <= 0.95 THEN '3_HIGH'
       ELSE '4_VERY_HIGH' END AS ltv_band
FROM d
