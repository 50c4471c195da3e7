SELECT CASE WHEN year_no IS NULL THEN 'total' WHEN month_no IS NULL THEN 'year' ELSE 'month' END
           AS period_level,
       year_no, month_no, $total(gross) AS gross_revenue, $total(net) AS net_revenue,
       $total(cost) AS total_costs,
       (net_revenue - $total(direct) - $total(overhead))::DECIMAL(28, 2) AS ebitda,
       (net_revenue - $total(direct)) / nullif(net_revenue, 0) AS gross_margin,
       (net_revenue - total_costs) / nullif(net_revenue, 0) AS net_margin
FROM (SELECT *, year(month)::INT AS year_no, month(month)::INT AS month_no FROM postings)
GROUP BY ROLLUP (year_no, month_no)
