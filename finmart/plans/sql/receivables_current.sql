SELECT client, day AS issue_date, due_date, amount, status, days_late,
       (SELECT count(DISTINCT grain) FROM listings WHERE invoice = invoices.invoice) AS state_count,
       is_overdue
FROM invoices
