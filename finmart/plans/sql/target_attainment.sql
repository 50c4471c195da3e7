WITH years AS (
    SELECT business_unit, year(month)::INT AS year_no, $total(net) AS net_revenue,
           $total(cost) AS spent, $total(gross) / count(DISTINCT client) AS ticket
    FROM postings
    GROUP BY business_unit, year_no
    HAVING count(client) > 0
)
SELECT this.business_unit, this.year_no,
       (this.net_revenue - this.spent) / nullif(this.net_revenue, 0) AS net_margin,
       this.net_revenue / nullif(prior.net_revenue, 0) - 1 AS growth,
       this.ticket AS average_ticket, net_margin - margin_target AS margin_gap,
       growth - growth_target AS growth_gap, average_ticket - targets.amount AS ticket_gap
FROM years this
JOIN newest targets ON fact = 'fact_targets' AND targets.business_unit = this.business_unit
LEFT JOIN years prior
    ON prior.business_unit = this.business_unit AND prior.year_no = this.year_no - 1
