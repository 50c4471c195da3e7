WITH calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS shown
    FROM revenue
),
sums AS (
    SELECT shown,
           (SELECT $total(net) FROM revenue WHERE month = shown) AS net_revenue,
           (SELECT $total(net) FROM revenue WHERE year(month) = year(shown) AND month <= shown)
               AS ytd_net,
           (SELECT $total(net) FROM revenue
            WHERE year(month) = year(shown) - 1 AND month(month) <= month(shown)) AS prior_ytd_net
    FROM calendar
)
SELECT shown AS month, net_revenue, ytd_net, prior_ytd_net,
       ytd_net / nullif(prior_ytd_net, 0) - 1 AS growth
FROM sums
