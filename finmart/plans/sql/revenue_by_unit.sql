SELECT month, business_unit, $total(amount) AS gross_revenue, $total(net) AS net_revenue,
       net_revenue / nullif(sum(net_revenue) OVER (PARTITION BY month), 0) AS net_share
FROM revenue
GROUP BY month, business_unit
