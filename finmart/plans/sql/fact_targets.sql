SELECT business_unit, margin_target, growth_target, amount AS avg_ticket_target, batch_id
FROM merged
WHERE fact = 'fact_targets'
