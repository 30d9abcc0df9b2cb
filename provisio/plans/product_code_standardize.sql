-- Canonical product and province per loan.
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
  CASE WHEN upper(rtrim(province)) IN ('AB','BC','MB','NB','NL','NS','NT','NU','ON','PE','QC','SK','YT')
       THEN upper(rtrim(province)) ELSE 'UNKNOWN' END AS province,
  CAST(origination_date AS DATE) AS orig_date
FROM loan_book
