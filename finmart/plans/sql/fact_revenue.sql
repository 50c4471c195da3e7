SELECT date_id, business_unit, client, contract_type, amount AS gross_revenue, taxes,
       net AS net_revenue, batch_id
FROM merged
WHERE fact = 'fact_revenue'
