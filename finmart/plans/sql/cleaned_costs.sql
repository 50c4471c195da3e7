SELECT row_id, c.source_file, c.received_at, $time(c.data_competencia) AS data_competencia,
       category AS categoria, expense_type AS tipo_despesa, cost_center AS centro_custo, valor,
       $label(observacao) AS observacao, $label(aprovador) AS aprovador
FROM custos_despesas c JOIN staged USING (row_id)
WHERE sheet = 'custos_despesas'
