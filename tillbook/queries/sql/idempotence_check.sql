WITH $one_day_load
SELECT table_name, rows_before, rows_before + n_inserted AS rows_first,
       rows_before + n_inserted AS rows_second, n_inserted + n_changed AS changed_first,
       0::BIGINT AS changed_second
FROM growth
