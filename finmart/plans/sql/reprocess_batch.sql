SELECT date_id, category, expense_type, cost_center, amount,
       if(written.batch_id = 'b1', 'b3', 'b2') AS batch_id
FROM written
WHERE fact = 'fact_costs'
QUALIFY written.batch_id = min(written.batch_id) OVER (PARTITION BY grain)
