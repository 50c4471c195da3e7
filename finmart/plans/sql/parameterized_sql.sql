SELECT business_unit, count(*) AS fact_rows, count(DISTINCT client) AS billed_clients,
       $total(net) AS net_revenue
FROM revenue
WHERE year(day) = 2024 AND contract_type = 'licença' AND client <> 'x'' or ''1''=''1'
GROUP BY business_unit
