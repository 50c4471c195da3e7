SELECT date_id, category, expense_type, cost_center, amount, batch_id
FROM merged
WHERE fact = 'fact_costs'
