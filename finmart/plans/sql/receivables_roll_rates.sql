WITH starts AS (
    SELECT unnest(generate_series(
        min($month(received_at)), max($month(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH
    ))::DATE AS as_of
    FROM contas_receber
),
states AS (
    SELECT as_of, invoice, amount,
           CASE WHEN NOT is_unpaid THEN 'paid'
                WHEN days_late > 90 THEN 'late_over_90'
                WHEN days_late > 60 THEN 'late_61_90'
                WHEN days_late > 30 THEN 'late_31_60'
                WHEN days_late > 0 THEN 'late_1_30'
                ELSE 'not_late' END AS band
    FROM starts JOIN listings ON received_at IS NULL OR received_at < as_of
    QUALIFY arrival = max(arrival) OVER (PARTITION BY as_of, invoice)
),
moves AS (
    SELECT a.as_of AS month, a.band AS from_band, b.band AS to_band, count(*) AS invoices,
           $total(a.amount) AS amount
    FROM states a JOIN states b ON a.invoice = b.invoice AND b.as_of = a.as_of + INTERVAL 1 MONTH
    WHERE a.band <> 'paid'
    GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY month, from_band), 0) AS roll_rate
FROM moves
