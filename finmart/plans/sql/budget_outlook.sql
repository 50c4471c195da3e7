WITH seen AS (
    SELECT business_unit, budget_type, year(month)::INT AS year_no, closed::INT AS closed_months,
           if(month(month) <= closed, actual, 0) AS booked,
           if(month(month) > closed, planned, 0) AS ahead, planned
    FROM planned_and_actual, generate_series(1, 12) months (closed)
)
SELECT business_unit, budget_type, year_no, closed_months, $total(booked) AS actual_to_date,
       $total(ahead) AS remaining_budget,
       (actual_to_date + remaining_budget)::DECIMAL(28, 2) AS outlook_amount,
       $total(planned) AS year_budget,
       (outlook_amount - year_budget)::DECIMAL(28, 2) AS variance_amount,
       variance_amount / nullif(year_budget, 0) AS variance_ratio
FROM seen
GROUP BY business_unit, budget_type, year_no, closed_months
