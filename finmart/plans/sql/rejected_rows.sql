WITH required_cells AS (
    SELECT 'faturamento' AS sheet, row_id,
           ['data_competencia', 'unidade_negocio', 'cliente', 'tipo_contrato'] AS names,
           [data_competencia, unidade_negocio, cliente, tipo_contrato] AS cells
    FROM faturamento
    UNION ALL
    SELECT 'custos_despesas', row_id,
           ['data_competencia', 'categoria', 'tipo_despesa', 'centro_custo'],
           [data_competencia, categoria, tipo_despesa, centro_custo]
    FROM custos_despesas
    UNION ALL
    SELECT 'orcamento', row_id, ['data_competencia', 'tipo', 'categoria'],
           [data_competencia, tipo, categoria]
    FROM orcamento
    UNION ALL SELECT 'contas_receber', row_id, ['cliente'], [cliente] FROM contas_receber
    UNION ALL
    SELECT 'metas_negocio', row_id, ['unidade_negocio'], [unidade_negocio] FROM metas_negocio
),
refused AS (
    SELECT *, if(day IS NULL, 1, list_position(list_transform(cells, lambda c: c IS NULL), true))
                  AS failing
    FROM staged JOIN required_cells USING (sheet, row_id)
    WHERE NOT complete OR grain NOT IN (SELECT grain FROM loaded)
)
SELECT sheet, row_id, source_file, names[failing] AS column_name,
       CASE WHEN cells[failing] IS NULL THEN 'missing'
            WHEN complete THEN 'unknown_unit'
            ELSE 'bad_date' END AS reason,
       cells[failing] AS raw_value
FROM refused
