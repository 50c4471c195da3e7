WITH known AS (
    SELECT as_of::DATE AS as_of, unpaid
    FROM generate_series(DATE '2023-02-01', DATE '2026-04-01', INTERVAL 1 MONTH) closings (as_of)
    LEFT JOIN listings ON received_at IS NULL OR received_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, invoice ORDER BY arrival DESC) = 1
),
balances AS (
    SELECT as_of, (as_of - INTERVAL 3 MONTH)::DATE AS since, $total(unpaid) AS unpaid_amount
    FROM known
    GROUP BY as_of
)
SELECT as_of, unpaid_amount, $total(amount) AS recent_gross,
       unpaid_amount / nullif(recent_gross, 0) * (as_of - since) AS days_outstanding
FROM balances LEFT JOIN revenue ON day >= since AND day < as_of
GROUP BY as_of, since, unpaid_amount
