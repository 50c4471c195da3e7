-- The sheets as cleaned rows, the rows that facts keep, and the sums that reports share.
WITH date_cells AS (
    SELECT 'faturamento' AS sheet, 'data_competencia' AS column_name, data_competencia AS raw_text
    FROM faturamento
    UNION ALL SELECT 'custos_despesas', 'data_competencia', data_competencia FROM custos_despesas
    UNION ALL SELECT 'orcamento', 'data_competencia', data_competencia FROM orcamento
    UNION ALL SELECT 'contas_receber', 'data_emissao', data_emissao FROM contas_receber
    UNION ALL SELECT 'contas_receber', 'data_vencimento', data_vencimento FROM contas_receber
),
raw_cells AS (
    SELECT 'faturamento' AS sheet, * FROM (SELECT COLUMNS(*)::TEXT FROM faturamento)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (* EXCLUDE (row_id, source_file, received_at)))
    UNION ALL
    SELECT 'custos_despesas' AS sheet, * FROM (SELECT COLUMNS(*)::TEXT FROM custos_despesas)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (* EXCLUDE (row_id, source_file, received_at)))
    UNION ALL
    SELECT 'orcamento' AS sheet, * FROM (SELECT COLUMNS(*)::TEXT FROM orcamento)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (* EXCLUDE (row_id, source_file, received_at)))
    UNION ALL
    SELECT 'contas_receber' AS sheet, * FROM (SELECT COLUMNS(*)::TEXT FROM contas_receber)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (* EXCLUDE (row_id, source_file, received_at)))
    UNION ALL
    SELECT 'metas_negocio' AS sheet, * FROM (SELECT COLUMNS(*)::TEXT FROM metas_negocio)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (* EXCLUDE (row_id, source_file, received_at)))
),
date_forms AS (
    SELECT raw_text,
           $trim(raw_text) AS trimmed,
           try_strptime(trimmed, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) AS iso,
           try_strptime(trimmed, '%m/%d/%Y') AS mdy,
           try_strptime(trimmed, '%d/%m/%Y') AS dmy
    FROM (SELECT DISTINCT raw_text FROM date_cells)
),
date_texts AS (
    SELECT raw_text, coalesce(iso, mdy, dmy) AS month_first, coalesce(iso, dmy, mdy) AS day_first
    FROM date_forms
    WHERE regexp_full_match(trimmed, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
      AND year(coalesce(iso, mdy, dmy)) BETWEEN 1678 AND 2261
),

-- Every non-blank row of the five sheets; columns that a sheet lacks are null.
sheet_rows AS (
    SELECT 'fact_revenue' AS fact, 'faturamento' AS sheet, row_id, source_file, received_at,
           $time(data_competencia)::DATE AS day, $label(unidade_negocio) AS business_unit,
           $label(cliente) AS client, $label(tipo_contrato) AS contract_type,
           receita_bruta AS amount, impostos AS taxes, receita_liquida AS net,
           business_unit || client || contract_type AS needed
    FROM faturamento
    WHERE coalesce(data_competencia, unidade_negocio, cliente, tipo_contrato, observacao) NOTNULL
       OR coalesce(receita_bruta, impostos, receita_liquida) NOTNULL
    UNION ALL BY NAME
    SELECT 'fact_costs' AS fact, 'custos_despesas' AS sheet, row_id, source_file, received_at,
           $time(data_competencia)::DATE AS day, $label(categoria) AS category,
           $label(tipo_despesa) AS expense_type, $label(centro_custo) AS cost_center,
           valor AS amount,
           category || expense_type || cost_center AS needed
    FROM custos_despesas
    WHERE coalesce(data_competencia, categoria, tipo_despesa, centro_custo, observacao, aprovador,
                   valor::TEXT) NOTNULL
    UNION ALL BY NAME
    SELECT 'fact_budget' AS fact, 'orcamento' AS sheet, row_id, source_file, received_at,
           $time(data_competencia)::DATE AS day, $label(tipo) AS budget_type,
           $label(categoria) AS business_unit, valor_orcado AS amount,
           budget_type || business_unit AS needed
    FROM orcamento
    WHERE coalesce(data_competencia, tipo, categoria, valor_orcado::TEXT) NOTNULL
    UNION ALL BY NAME
    SELECT 'fact_receivables' AS fact, 'contas_receber' AS sheet, row_id, source_file, received_at,
           $label(cliente) AS client, $time(data_emissao)::DATE AS day,
           $time(data_vencimento)::DATE AS due_date, $label(status) AS status, valor AS amount,
           valor AS invoiced, dias_atraso AS days_late, client AS needed
    FROM contas_receber
    WHERE coalesce(cliente, data_emissao, data_vencimento, status) NOTNULL
       OR coalesce(valor, dias_atraso) NOTNULL
    UNION ALL BY NAME
    SELECT 'fact_targets' AS fact, 'metas_negocio' AS sheet, row_id, source_file, received_at,
           $label(unidade_negocio) AS business_unit, margem_meta AS margin_target,
           crescimento_meta AS growth_target, ticket_medio_meta AS amount,
           business_unit AS needed
    FROM metas_negocio
    WHERE unidade_negocio NOTNULL
       OR coalesce(margem_meta, crescimento_meta, ticket_medio_meta) NOTNULL
),
staged AS (
    SELECT *,
           needed NOTNULL AND (day NOTNULL OR fact IN ('fact_receivables', 'fact_targets'))
               AS complete,
           if(received_at >= DATE '2025-07-01', 'b2', 'b1') AS batch_id,
           $month(day) AS month,
           strftime(day, '%Y%m%d')::INT AS date_id,
           row_number() OVER (ORDER BY received_at NULLS FIRST, row_id) AS arrival,
           dense_rank() OVER (
               ORDER BY fact, day, business_unit, client, contract_type, category, expense_type,
                        cost_center, budget_type, due_date, status, invoiced, days_late
           ) AS grain
    FROM sheet_rows
),
members AS (
    SELECT 'dim_' || if(name IN ('day', 'due_date'), 'date', name) AS dimension, member,
           min(batch_id) AS first_batch
    FROM (
        UNPIVOT (
            SELECT batch_id, day::TEXT AS day, due_date::TEXT AS due_date, client, business_unit,
                   contract_type, category, expense_type, cost_center, status, budget_type
            FROM staged
            WHERE fact <> 'fact_targets'
        ) ON COLUMNS(* EXCLUDE (batch_id)) INTO NAME name VALUE member
    )
    GROUP BY ALL
),
units AS (SELECT member, first_batch FROM members WHERE dimension = 'dim_business_unit'),
warehouse_tables AS (
    SELECT unnest([
        'dim_date', 'dim_client', 'dim_business_unit', 'dim_contract_type', 'dim_category',
        'dim_expense_type', 'dim_cost_center', 'dim_status', 'dim_budget_type', 'fact_revenue',
        'fact_costs', 'fact_budget', 'fact_receivables', 'fact_targets'
    ]) AS table_name
),

-- The facts after one run.
newest AS (
    SELECT * FROM staged WHERE complete QUALIFY arrival = max(arrival) OVER (PARTITION BY grain)
),
loaded AS (
    SELECT * FROM newest WHERE fact <> 'fact_targets' OR business_unit IN (SELECT member FROM units)
),

-- The rows that each of two runs accepts and writes, and the facts after each run.
accepted AS (
    SELECT * FROM staged
    WHERE complete AND (
        fact <> 'fact_targets'
        OR business_unit IN (SELECT member FROM units WHERE first_batch <= batch_id)
    )
),
written AS (
    SELECT * FROM accepted QUALIFY arrival = max(arrival) OVER (PARTITION BY grain, batch_id)
),
merged AS (SELECT * FROM written QUALIFY batch_id = max(batch_id) OVER (PARTITION BY grain)),
rows_after_run AS (
    SELECT 'b1' AS after_run, fact AS table_name, batch_id, amount FROM written
    WHERE batch_id = 'b1'
    UNION ALL SELECT 'b2', fact, batch_id, amount FROM merged
    UNION ALL SELECT 'b1', dimension, first_batch, NULL FROM members WHERE first_batch = 'b1'
    UNION ALL SELECT 'b2', dimension, first_batch, NULL FROM members
    UNION ALL SELECT unnest(['b1', 'b2']), table_name, NULL, NULL FROM warehouse_tables
),
tables_after_run AS (
    SELECT after_run, table_name, count(batch_id) AS row_count,
           count(*) FILTER (batch_id = after_run) AS written_rows,
           if(table_name LIKE 'fact%', $total(amount), NULL) AS amount_total
    FROM rows_after_run
    GROUP BY after_run, table_name
),

-- What reports read.
revenue AS (SELECT * FROM newest WHERE fact = 'fact_revenue'),
budget AS (SELECT * FROM newest WHERE fact = 'fact_budget'),
register AS (
    SELECT $label(centro_custo) AS center, $label(unidade_negocio) AS unit,
           $label(centro_pai) AS parent
    FROM mapa_centros
    WHERE centro_custo IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY center ORDER BY received_at DESC NULLS LAST, row_id DESC
    ) = 1
),
costs AS (
    SELECT month, category, expense_type, cost_center, amount,
           coalesce(unit, 'UNALLOCATED') AS business_unit,
           if(category = 'custo direto', amount, 0) AS direct,
           if(category = 'depreciação', amount, 0) AS written_off,
           if(category = 'financeiro', amount, 0) AS financial,
           amount - direct - written_off - financial AS overhead
    FROM newest LEFT JOIN register ON center = cost_center
    WHERE fact = 'fact_costs'
),
postings AS (
    SELECT month, business_unit, client, amount AS gross, net FROM revenue
    UNION ALL BY NAME
    SELECT month, business_unit, amount AS cost, direct, overhead, written_off, financial FROM costs
),
monthly_revenue AS (SELECT month, $total(net) AS net_revenue FROM revenue GROUP BY month),
monthly AS (
    SELECT month, $total(net) AS net_revenue, $total(cost) AS total_costs,
           $total(direct) AS direct_costs, $total(overhead) AS operating_expenses,
           $total(gross) / nullif(count(DISTINCT client), 0) AS average_ticket
    FROM postings
    GROUP BY month
),
client_shares AS (
    SELECT client, $total(net) AS net_revenue, max(day) AS last_billed,
           coalesce(sum(net / nullif(monthly.net_revenue, 0) * total_costs), 0) AS allocated_costs
    FROM revenue JOIN monthly USING (month)
    GROUP BY client
),
planned_and_actual AS (
    SELECT month, business_unit, 'receita' AS budget_type, net AS actual FROM revenue
    UNION ALL SELECT month, business_unit, 'custo', amount FROM costs
    UNION ALL BY NAME
    SELECT month, business_unit, budget_type, amount AS planned FROM budget
    WHERE budget_type IN ('receita', 'custo')
),
listings AS (
    SELECT *, dense_rank() OVER (ORDER BY client, day, due_date, amount) AS invoice,
           status IS DISTINCT FROM 'pago' AS is_unpaid,
           is_unpaid AND coalesce(days_late, 0) > 0 AS is_overdue,
           if(is_unpaid, amount, 0) AS unpaid, if(is_overdue, amount, 0) AS overdue
    FROM staged
    WHERE fact = 'fact_receivables' AND complete
),
invoices AS (SELECT * FROM listings QUALIFY arrival = max(arrival) OVER (PARTITION BY invoice))
