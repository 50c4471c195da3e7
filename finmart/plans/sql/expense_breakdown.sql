SELECT (3 - bit_count(grouping(category, expense_type, cost_center)))::INT AS detail_level,
       category, expense_type, cost_center, $total(amount) AS amount, count(*) AS fact_rows,
       $total(amount) / (SELECT nullif(sum(amount), 0) FROM costs) AS total_share
FROM costs
GROUP BY ROLLUP (category, expense_type, cost_center)
