-- Checks of the seven days to 2025-06-30 with a traffic-light status.
SELECT check_id, check_date, table_name, check_type, check_result, record_count, metric_value,
  CASE check_result WHEN 'PASS' THEN 'Green' WHEN 'WARNING' THEN 'Yellow' WHEN 'FAIL' THEN 'Red'
       ELSE 'Unknown' END AS status
FROM dq_log WHERE check_date BETWEEN DATE '2025-06-23' AND DATE '2025-06-30'
