WITH label_cells (dimension, spelling) AS (
    SELECT 'dim_client', cliente FROM faturamento
    UNION ALL SELECT 'dim_client', cliente FROM contas_receber
    UNION ALL SELECT 'dim_business_unit', unidade_negocio FROM faturamento
    UNION ALL SELECT 'dim_business_unit', categoria FROM orcamento
    UNION ALL SELECT 'dim_contract_type', tipo_contrato FROM faturamento
    UNION ALL SELECT 'dim_category', categoria FROM custos_despesas
    UNION ALL SELECT 'dim_expense_type', tipo_despesa FROM custos_despesas
    UNION ALL SELECT 'dim_cost_center', centro_custo FROM custos_despesas
    UNION ALL SELECT 'dim_status', status FROM contas_receber
    UNION ALL SELECT 'dim_budget_type', tipo FROM orcamento
),
counted AS (SELECT *, count(*) AS cells FROM label_cells WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT dimension, $label(spelling) AS member, sum(cells)::BIGINT AS cell_count,
       count(*) AS spellings, first(spelling ORDER BY cells DESC, spelling) AS usual_spelling
FROM counted
GROUP BY ALL
