SELECT * FROM {{decoded_bars}}
