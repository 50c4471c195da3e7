SELECT row_id, day AS issue_date, due_date, days_late > 0 AS is_late
FROM invoices
