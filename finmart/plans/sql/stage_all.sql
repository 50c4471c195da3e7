WITH sheet_columns AS (
    SELECT 'faturamento' AS sheet, column_name FROM (DESCRIBE faturamento)
    UNION ALL SELECT 'custos_despesas', column_name FROM (DESCRIBE custos_despesas)
    UNION ALL SELECT 'orcamento', column_name FROM (DESCRIBE orcamento)
    UNION ALL SELECT 'contas_receber', column_name FROM (DESCRIBE contas_receber)
    UNION ALL SELECT 'metas_negocio', column_name FROM (DESCRIBE metas_negocio)
    UNION ALL SELECT 'mapa_centros', column_name FROM (DESCRIBE mapa_centros)
),
register_cells AS (
    SELECT 'mapa_centros' AS sheet, * FROM (SELECT COLUMNS(*)::TEXT FROM mapa_centros)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (* EXCLUDE (row_id, source_file, received_at)))
),
kept AS (
    SELECT *, name AS column_name FROM (FROM raw_cells UNION ALL FROM register_cells)
    QUALIFY count(cell) OVER (PARTITION BY sheet, row_id) > 0
)
SELECT sheet, column_name, contains(column_name, 'data') AS is_date, count(row_id) AS row_count,
       count(if(contains(column_name, 'data'), raw_text, cell)) AS filled_count
FROM sheet_columns LEFT JOIN kept USING (sheet, column_name) LEFT JOIN date_texts ON raw_text = cell
WHERE column_name NOT IN ('row_id', 'source_file', 'received_at')
GROUP BY sheet, column_name
