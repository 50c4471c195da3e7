SELECT this.month, this.net_revenue, earlier.net_revenue AS previous_net,
       this.net_revenue / nullif(earlier.net_revenue, 0) - 1 AS growth
FROM monthly_revenue this
LEFT JOIN monthly_revenue earlier ON earlier.month = this.month - INTERVAL 1 MONTH
