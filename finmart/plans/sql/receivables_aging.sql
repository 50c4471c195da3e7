SELECT client, count(*) AS unpaid_invoices, $total(amount) AS unpaid_amount,
       $total(CASE WHEN days_late <= 0 OR days_late IS NULL THEN amount END) AS not_late,
       $total(CASE WHEN days_late BETWEEN 1 AND 30 THEN amount END) AS late_1_30,
       $total(CASE WHEN days_late BETWEEN 31 AND 60 THEN amount END) AS late_31_60,
       $total(CASE WHEN days_late BETWEEN 61 AND 90 THEN amount END) AS late_61_90,
       $total(CASE WHEN days_late > 90 THEN amount END) AS late_over_90,
       max(days_late) AS max_days_late
FROM invoices
WHERE is_unpaid
GROUP BY client
