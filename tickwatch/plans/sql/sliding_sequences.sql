SELECT * FROM {{feature_sequences}}
