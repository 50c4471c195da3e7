WITH spent AS (SELECT month, business_unit, $total(amount) AS total_costs FROM costs GROUP BY ALL),
allowed AS (
    SELECT month, business_unit, $total(amount) AS budget_amount
    FROM budget
    WHERE budget_type = 'custo'
    GROUP BY ALL
)
SELECT *, (total_costs - budget_amount)::DECIMAL(28, 2) AS overrun
FROM spent JOIN allowed USING (month, business_unit)
WHERE total_costs > budget_amount
