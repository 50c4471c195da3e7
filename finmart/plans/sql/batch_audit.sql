WITH outcomes AS (
    SELECT s.batch_id, s.fact,
           CASE WHEN s.arrival NOT IN (SELECT arrival FROM accepted) THEN 'rejected'
                WHEN s.arrival NOT IN (SELECT arrival FROM written) THEN 'superseded'
                WHEN s.grain IN (SELECT grain FROM written WHERE batch_id < s.batch_id)
                    THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM staged s
    UNION ALL
    SELECT unnest(['b1', 'b2']), table_name, NULL FROM warehouse_tables
    WHERE table_name LIKE 'fact%'
)
SELECT batch_id, fact, count(outcome) AS staged,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated
FROM outcomes
GROUP BY ALL
