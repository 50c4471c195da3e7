SELECT date_id, budget_type, business_unit, amount AS budget_amount, batch_id
FROM merged
WHERE fact = 'fact_budget'
