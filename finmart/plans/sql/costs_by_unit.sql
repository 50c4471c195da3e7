SELECT month, business_unit, $total(amount) AS total_costs,
       count(DISTINCT cost_center) AS cost_centers
FROM costs
GROUP BY ALL
