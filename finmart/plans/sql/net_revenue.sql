SELECT month, $total(net) AS net_revenue, $total(taxes) AS taxes,
       $total(taxes) / nullif(sum(amount), 0) AS tax_rate
FROM revenue
GROUP BY month
