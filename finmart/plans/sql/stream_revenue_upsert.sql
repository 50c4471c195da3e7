SELECT date_id, business_unit, client, contract_type, amount AS gross_revenue, taxes,
       net AS net_revenue, row_id
FROM revenue
