WITH balances AS (
    SELECT client, $total(unpaid) AS unpaid, $total(overdue) AS overdue
    FROM invoices
    GROUP BY client
)
SELECT client, coalesce(net_revenue, 0) AS net_revenue, last_billed,
       coalesce(net_revenue - allocated_costs, 0) AS profit,
       coalesce(unpaid, 0) AS unpaid_amount, coalesce(overdue, 0) AS overdue_amount
FROM client_shares FULL JOIN balances USING (client)
