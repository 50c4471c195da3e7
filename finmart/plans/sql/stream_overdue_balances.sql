SELECT client, count(*) AS overdue_invoices, $total(amount) AS overdue_amount,
       max(days_late) AS max_days_late
FROM invoices
WHERE is_overdue
GROUP BY client
