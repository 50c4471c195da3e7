SELECT $month(due_date) AS due_month, count(*) AS invoices, $total(amount) AS total_amount,
       $total(overdue) AS overdue_amount,
       overdue_amount / nullif(total_amount, 0) AS delinquency_rate
FROM invoices
GROUP BY due_month
