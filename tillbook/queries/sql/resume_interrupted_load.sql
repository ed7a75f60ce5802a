WITH $one_day_load
FROM altered
