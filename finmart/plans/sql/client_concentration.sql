SELECT client, net_revenue, row_number() OVER ranked AS revenue_rank,
       net_revenue / sum(net_revenue) OVER () AS net_share,
       sum(net_revenue) OVER ranked / sum(net_revenue) OVER () AS cumulative_share
FROM client_shares
WHERE net_revenue > 0
WINDOW ranked AS (ORDER BY net_revenue DESC, client)
