WITH sheet_columns AS (
    SELECT 'faturamento' AS sheet, * FROM (DESCRIBE faturamento)
    UNION ALL SELECT 'custos_despesas', * FROM (DESCRIBE custos_despesas)
    UNION ALL SELECT 'orcamento', * FROM (DESCRIBE orcamento)
    UNION ALL SELECT 'contas_receber', * FROM (DESCRIBE contas_receber)
    UNION ALL SELECT 'metas_negocio', * FROM (DESCRIBE metas_negocio)
)
SELECT c.sheet, column_name, count(row_id) AS row_count, row_count - count(cell) AS null_count,
       if(column_type = 'VARCHAR', max(length(cell)), NULL) AS max_length,
       count(DISTINCT cell) AS distinct_values
FROM sheet_columns c LEFT JOIN raw_cells ON raw_cells.sheet = c.sheet AND name = column_name
WHERE column_name NOT IN ('row_id', 'source_file', 'received_at')
GROUP BY c.sheet, column_name, column_type
