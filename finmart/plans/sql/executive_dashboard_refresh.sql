SELECT m.month, m.net_revenue,
       billed.net_revenue / nullif(last_month.net_revenue, 0) - 1 AS mom_growth,
       billed.net_revenue / nullif(last_year.net_revenue, 0) - 1 AS yoy_growth,
       (m.net_revenue - direct_costs - operating_expenses)::DECIMAL(28, 2) AS ebitda,
       (m.net_revenue - total_costs) / nullif(m.net_revenue, 0) AS net_margin,
       average_ticket,
       m.net_revenue / (
           SELECT nullif(sum(amount), 0) FROM budget
           WHERE budget.month = m.month AND budget_type = 'receita'
       ) AS revenue_adherence,
       (
           SELECT $total(overdue) / nullif(sum(amount), 0) FROM invoices
           WHERE $month(due_date) = m.month
       ) AS delinquency_rate
FROM monthly m
LEFT JOIN monthly_revenue billed ON billed.month = m.month
LEFT JOIN monthly_revenue last_month ON last_month.month = m.month - INTERVAL 1 MONTH
LEFT JOIN monthly_revenue last_year ON last_year.month = m.month - INTERVAL 1 YEAR
