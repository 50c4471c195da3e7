SELECT sheet, row_id, source_file, day AS accrual_date, coalesce(client, cost_center) AS member,
       amount, count(*) OVER own AS group_rows,
       median(abs(amount) * 100::DECIMAL(38, 1)) OVER own / 100 AS median_amount,
       abs(amount) / median_amount AS times_median
FROM newest
WHERE fact IN ('fact_revenue', 'fact_costs') AND amount <> 0
WINDOW own AS (PARTITION BY sheet, client, cost_center)
QUALIFY group_rows >= 5 AND abs(amount) > 10 * median(abs(amount)::DECIMAL(30, 4)) OVER own
