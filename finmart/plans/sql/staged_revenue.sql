SELECT row_id, $time(f.data_competencia) AS data_competencia,
       $label(unidade_negocio) AS unidade_negocio, $label(cliente) AS cliente,
       $label(tipo_contrato) AS tipo_contrato, receita_bruta, impostos, receita_liquida,
       $label(observacao) AS observacao
FROM faturamento f JOIN staged USING (row_id)
WHERE sheet = 'faturamento' AND batch_id = 'b2'
