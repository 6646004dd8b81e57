SELECT * FROM {{stand_in_errors}}
