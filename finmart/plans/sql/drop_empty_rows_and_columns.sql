WITH sheet_columns AS (
    SELECT sheet, source_file, name, count(cell) AS filled,
           list_position(CASE sheet
               WHEN 'orcamento' THEN ['data_competencia', 'tipo', 'categoria', 'valor_orcado']
               ELSE ['data_competencia', 'unidade_negocio', 'cliente', 'tipo_contrato',
                     'receita_bruta', 'impostos', 'receita_liquida', 'categoria', 'tipo_despesa',
                     'centro_custo', 'data_emissao', 'data_vencimento', 'status', 'valor',
                     'dias_atraso', 'observacao', 'aprovador', 'margem_meta', 'crescimento_meta',
                     'ticket_medio_meta'] END, name) AS place
    FROM raw_cells
    GROUP BY sheet, source_file, name
),
column_losses AS (
    SELECT sheet, source_file,
           coalesce(string_agg(name, ',' ORDER BY place) FILTER (filled = 0), '') AS dropped_columns
    FROM sheet_columns
    GROUP BY ALL
),
row_losses AS (
    SELECT sheet, source_file, count(DISTINCT row_id) FILTER (cell IS NOT NULL) AS kept_rows,
           count(DISTINCT row_id) - kept_rows AS dropped_rows
    FROM raw_cells
    GROUP BY sheet, source_file
)
SELECT * FROM row_losses JOIN column_losses USING (sheet, source_file)
