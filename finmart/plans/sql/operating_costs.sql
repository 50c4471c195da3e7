SELECT month, (direct_costs + operating_expenses)::DECIMAL(28, 2) AS operating_costs, net_revenue,
       operating_costs / nullif(net_revenue, 0) AS cost_share
FROM monthly
