SELECT client, date_id AS issue_date_id, strftime(due_date, '%Y%m%d')::INT AS due_date_id,
       status, amount, days_late, batch_id
FROM merged
WHERE fact = 'fact_receivables'
