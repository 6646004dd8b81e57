SELECT symbol, end_date, flatten(sequence) AS features FROM {{scaled_sequences}}
