SELECT fact, day AS fact_date, due_date, business_unit, client, contract_type, category,
       expense_type, cost_center, budget_type, status, days_late, amount
FROM loaded
