SELECT * FROM model_versions WHERE model_name = 'iforest_seq10' AND active
ORDER BY training_date DESC, version DESC LIMIT 1
