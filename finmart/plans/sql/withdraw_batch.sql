WITH runs AS (
    SELECT *, CASE WHEN batch_id = 'b2' THEN 'r3'
                   WHEN received_at >= DATE '2025-01-01' THEN 'r2'
                   ELSE 'r1' END AS run
    FROM staged
),
known_units AS (
    SELECT business_unit AS unit, min(run) AS first_run FROM runs
    WHERE fact <> 'fact_targets'
    GROUP BY unit
),
kept AS (
    SELECT moment, fact, month, run, amount
    FROM runs LEFT JOIN known_units ON unit = business_unit
    JOIN (VALUES ('before'), ('after')) moments (moment) ON moment = 'before' OR run <> 'r2'
    WHERE complete AND (fact <> 'fact_targets' OR first_run <= run)
    QUALIFY arrival = max(arrival) OVER (PARTITION BY moment, grain)
)
SELECT moment, fact, month, run AS batch_id, count(*) AS row_count, $total(amount) AS amount_total
FROM kept
GROUP BY ALL
