SELECT b.fact, b.month, count(*) - count(a.grain) AS added_rows, count(a.grain) AS restated_rows,
       ($total(b.amount) - $total(a.amount))::DECIMAL(28, 2) AS amount_change
FROM written b LEFT JOIN written a ON a.grain = b.grain AND a.batch_id = 'b1'
WHERE b.batch_id = 'b2'
  AND [a.grain, a.amount, a.taxes, a.net, a.margin_target, a.growth_target]
      IS DISTINCT FROM [b.grain, b.amount, b.taxes, b.net, b.margin_target, b.growth_target]
GROUP BY b.fact, b.month
