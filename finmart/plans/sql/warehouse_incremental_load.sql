SELECT * FROM tables_after_run
