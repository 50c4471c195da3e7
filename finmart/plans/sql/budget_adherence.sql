SELECT month, budget_type, $total(actual) AS actual_amount, $total(planned) AS budget_amount,
       actual_amount / nullif(budget_amount, 0) AS adherence
FROM planned_and_actual
GROUP BY month, budget_type
