SELECT month, business_unit, budget_type, $total(actual) AS actual_amount,
       $total(planned) AS budget_amount,
       (actual_amount - budget_amount)::DECIMAL(28, 2) AS variance_amount,
       variance_amount / nullif(budget_amount, 0) AS variance_ratio
FROM planned_and_actual
GROUP BY month, business_unit, budget_type
