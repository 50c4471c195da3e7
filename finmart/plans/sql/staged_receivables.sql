SELECT row_id, client AS cliente, $time(r.data_emissao) AS data_emissao,
       $time(r.data_vencimento) AS data_vencimento, staged.status, valor, dias_atraso, batch_id
FROM contas_receber r JOIN staged USING (row_id)
WHERE sheet = 'contas_receber'
