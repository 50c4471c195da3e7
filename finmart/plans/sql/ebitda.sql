SELECT month, net_revenue, direct_costs, operating_expenses,
       (net_revenue - direct_costs - operating_expenses)::DECIMAL(28, 2) AS ebitda,
       ebitda / nullif(net_revenue, 0) AS ebitda_margin
FROM monthly
