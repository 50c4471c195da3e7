SELECT fact, month, batch_id, count(*) AS row_count, $total(amount) AS amount_total
FROM merged
GROUP BY ALL
