WITH RECURSIVE centers AS (
    SELECT name, $total(amount) AS own_amount
    FROM (
        SELECT cost_center AS name, amount FROM costs
        UNION ALL SELECT unnest([center, parent]), 0 FROM register
    )
    WHERE name IS NOT NULL
    GROUP BY name
),
reaches AS (
    SELECT name AS origin, own_amount AS spent, name AS above FROM centers
    UNION
    SELECT origin, spent, parent FROM reaches JOIN register ON center = above
)
SELECT name AS cost_center, own_amount, count(*) AS center_count, $total(spent) AS total_amount
FROM centers JOIN reaches ON above = name
GROUP BY ALL
