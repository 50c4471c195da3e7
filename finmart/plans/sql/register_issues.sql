WITH RECURSIVE above AS (
    SELECT center AS origin, parent AS ancestor FROM register
    UNION
    SELECT origin, parent FROM above JOIN register ON center = ancestor
),
issues (name, issue) AS (
    SELECT name, 'not_registered'
    FROM (SELECT cost_center AS name FROM costs UNION SELECT parent FROM register)
    WHERE name NOT IN (SELECT center FROM register)
    UNION ALL SELECT center, 'no_unit' FROM register WHERE unit IS NULL
    UNION ALL SELECT origin, 'in_cycle' FROM above WHERE origin = ancestor
)
SELECT name AS cost_center, issue, $total(amount) AS own_amount
FROM issues LEFT JOIN costs ON costs.cost_center = name
GROUP BY name, issue
