SELECT business_unit, year(day) AS year_no, count(DISTINCT client) AS billed_clients
FROM revenue
GROUP BY CUBE (business_unit, year_no)
