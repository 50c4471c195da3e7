SELECT client, net_revenue, allocated_costs, net_revenue - allocated_costs AS profit
FROM client_shares
UNION ALL
SELECT 'UNALLOCATED', 0, sum(total_costs), -sum(total_costs)
FROM monthly
WHERE net_revenue = 0 AND month IN (SELECT month FROM costs)
HAVING count(*) > 0
