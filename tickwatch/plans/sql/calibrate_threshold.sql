SELECT quantile_cont(error, 0.99) AS threshold FROM {{stand_in_errors}} HAVING count(*) > 0
