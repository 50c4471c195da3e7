WITH sums AS (
    SELECT cost_center, month, $total(costs.amount) AS spent,
           quantile_cont(spent::DECIMAL(32, 4), 0.25) OVER (PARTITION BY cost_center) AS low,
           quantile_cont(spent::DECIMAL(32, 4), 0.75) OVER (PARTITION BY cost_center) AS high
    FROM costs
    GROUP BY cost_center, month
)
SELECT cost_center, month, spent AS amount, low::DOUBLE AS q1, high::DOUBLE AS q3,
       if(spent < low, 'low', 'high') AS direction
FROM sums
WHERE spent NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
