WITH cohorts AS (
    SELECT cohort_month, month, count(DISTINCT client) AS clients, $total(net) AS net_revenue
    FROM revenue JOIN (SELECT client, min(month) AS cohort_month FROM revenue GROUP BY client)
        USING (client)
    GROUP BY ALL
)
SELECT this.*, this.clients / opening.clients AS client_retention,
       this.net_revenue / nullif(opening.net_revenue, 0) AS revenue_retention
FROM cohorts this
JOIN cohorts opening ON opening.cohort_month = this.cohort_month
WHERE opening.month = opening.cohort_month
