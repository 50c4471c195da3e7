WITH known AS (
    SELECT as_of::DATE AS as_of, is_unpaid, unpaid, overdue
    FROM generate_series(DATE '2023-02-01', DATE '2026-04-01', INTERVAL 1 MONTH) closings (as_of)
    LEFT JOIN listings ON received_at IS NULL OR received_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, invoice ORDER BY arrival DESC) = 1
)
SELECT as_of, count(*) FILTER (is_unpaid) AS unpaid_invoices, $total(unpaid) AS unpaid_amount,
       $total(overdue) AS overdue_amount, overdue_amount / nullif(unpaid_amount, 0) AS overdue_share
FROM known
GROUP BY as_of
