SELECT month, business_unit, $total(amount) AS gross_revenue, $total(net) AS net_revenue,
       count(DISTINCT client) AS billed_clients, gross_revenue / billed_clients AS average_ticket
FROM revenue
GROUP BY month, business_unit
