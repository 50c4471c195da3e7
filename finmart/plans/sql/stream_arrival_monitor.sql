WITH arrived AS (
    SELECT 'faturamento' AS sheet, row_id, received_at::DATE AS arrival_date FROM faturamento
    UNION ALL SELECT 'custos_despesas', row_id, received_at::DATE FROM custos_despesas
)
SELECT sheet, arrival_date, count(*) AS row_count,
       count(*) FILTER (complete IS NULL) AS blank_rows,
       count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (arrival_date >= month + INTERVAL 2 MONTH) AS late_rows
FROM arrived LEFT JOIN staged USING (sheet, row_id)
GROUP BY ALL
