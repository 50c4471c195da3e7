SELECT month, net_revenue, direct_costs,
       (net_revenue - direct_costs) / nullif(net_revenue, 0) AS gross_margin
FROM monthly
