SELECT month, business_unit, $total(net) AS net_revenue, $total(direct) AS direct_costs,
       $total(overhead) AS operating_expenses, $total(written_off) AS depreciation,
       $total(financial) AS financial_costs,
       (net_revenue - $total(cost))::DECIMAL(28, 2) AS net_result,
       net_result / nullif(net_revenue, 0) AS net_margin
FROM postings
GROUP BY month, business_unit
