SELECT 'stopped' AS moment, table_name, row_count,
       if(after_run = 'b2', written_rows, 0) AS b2_rows, amount_total
FROM tables_after_run
WHERE after_run = if(table_name LIKE 'dim%', 'b2', 'b1')
UNION ALL
SELECT 'restarted', table_name, row_count, written_rows, amount_total
FROM tables_after_run
WHERE after_run = 'b2'
