SELECT month, $total(amount) AS gross_revenue, count(*) AS fact_rows
FROM revenue
GROUP BY month
