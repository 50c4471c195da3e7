SELECT month, net_revenue, total_costs, (net_revenue - total_costs)::DECIMAL(28, 2) AS net_result,
       net_result / nullif(net_revenue, 0) AS net_margin
FROM monthly
