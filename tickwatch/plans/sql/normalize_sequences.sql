SELECT * FROM {{scaled_sequences}}
