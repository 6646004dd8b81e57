SELECT * EXCLUDE (reasons), len(reasons) = 0 AS accepted, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN model_name IS NULL THEN 'model_name_null' END,
    CASE WHEN length(model_name) > 50 THEN 'model_name_length' END,
    CASE WHEN version IS NULL THEN 'version_null' END,
    CASE WHEN length(version) > 20 THEN 'version_length' END,
    CASE WHEN model_name IS NOT NULL AND version IS NOT NULL
              AND count(*) OVER (PARTITION BY model_name, version) > 1 THEN 'version_duplicate' END,
    CASE WHEN model_type IS NULL THEN 'model_type_null' END,
    CASE WHEN length(model_type) > 30 THEN 'model_type_length' END,
    CASE WHEN training_date IS NULL THEN 'training_date_null' END,
    CASE WHEN coalesce(accuracy < 0 OR accuracy > 1, false) OR coalesce(precision_score < 0 OR precision_score > 1, false)
           OR coalesce(recall < 0 OR recall > 1, false) OR coalesce(f1_score < 0 OR f1_score > 1, false)
         THEN 'metric_out_of_range' END,
    CASE WHEN hyperparameters IS NOT NULL AND NOT coalesce(json_valid(hyperparameters) AND json_type(hyperparameters) = 'OBJECT', false)
         THEN 'hyperparameters_invalid' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM model_versions
)
