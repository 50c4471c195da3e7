SELECT row_id, source_file, day AS accrual_date, business_unit, client, contract_type,
       net AS net_revenue, (row_number() OVER versions)::INT AS recency_rank,
       lead(net) OVER versions AS previous_net, lag(received_at) OVER versions AS replaced_at
FROM staged
WHERE fact = 'fact_revenue' AND complete
WINDOW versions AS (PARTITION BY grain ORDER BY arrival DESC)
