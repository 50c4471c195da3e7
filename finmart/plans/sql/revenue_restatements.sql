SELECT a.day AS accrual_date, a.business_unit, a.client, a.contract_type,
       a.amount AS old_gross, a.taxes AS old_taxes, a.net AS old_net,
       b.amount AS new_gross, b.taxes AS new_taxes, b.net AS new_net,
       (coalesce(b.net, 0) - coalesce(a.net, 0))::DECIMAL(28, 2) AS net_change
FROM written a JOIN written b ON a.grain = b.grain AND a.batch_id < b.batch_id
WHERE a.fact = 'fact_revenue'
  AND (a.amount IS DISTINCT FROM b.amount OR a.taxes IS DISTINCT FROM b.taxes
       OR a.net IS DISTINCT FROM b.net)
