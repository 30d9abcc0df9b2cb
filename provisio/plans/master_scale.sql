-- Master-scale rating of the latest challenger PD per loan.
WITH s AS (
  SELECT loan_id, CASE WHEN isnan(pd_12m) THEN NULL ELSE pd_12m END AS pd, scored_at FROM challenger_scores),
l AS (
  SELECT loan_id, pd, row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC, pd DESC NULLS LAST) AS rn
  FROM s)
SELECT loan_id, pd AS pd_12m,
  CASE WHEN pd <= 0.001 THEN 1 WHEN pd <= 0.002 THEN 2 WHEN pd <= 0.003 THEN 3 WHEN pd <= 0.005 THEN 4
       WHEN pd <= 0.007 THEN 5 WHEN pd <= 0.01 THEN 6 WHEN pd <= 0.015 THEN 7 WHEN pd <= 0.02 THEN 8
       WHEN pd <= 0.03 THEN 9 WHEN pd <= 0.045 THEN 10 WHEN pd <= 0.065 THEN 11 WHEN pd <= 0.09 THEN 12
       WHEN pd <= 0.13 THEN 13 WHEN pd <= 0.18 THEN 14 WHEN pd <= 0.25 THEN 15 WHEN pd <= 0.35 THEN 16
       WHEN pd <= 0.5 THEN 17 WHEN pd <= 0.7 THEN 18 WHEN pd <= 0.9 THEN 19 ELSE 20 END AS rating
FROM l WHERE rn = 1 AND pd IS NOT NULL
