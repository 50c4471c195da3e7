WITH known AS (
    SELECT as_of::DATE AS as_of, month, amount, net
    FROM generate_series(DATE '2023-04-01', DATE '2026-04-01', INTERVAL 3 MONTH) closings (as_of)
    JOIN staged ON received_at IS NULL OR received_at < as_of
    WHERE fact = 'fact_revenue' AND complete
    QUALIFY arrival = max(arrival) OVER (PARTITION BY as_of, grain)
)
SELECT as_of, month, count(*) AS fact_rows, $total(amount) AS gross_revenue,
       $total(net) AS net_revenue
FROM known
GROUP BY ALL
