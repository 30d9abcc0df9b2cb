-- Model, parameter and overlay changes.
SELECT change_id, monitoring_date, upper(trim(metric_name)) AS change_type, old_value, new_value,
  change_reason, approved_by, created_at
FROM change_log WHERE upper(trim(metric_name)) IN ('MODEL_PARAMETER', 'OVERLAY', 'MODEL_VERSION')
