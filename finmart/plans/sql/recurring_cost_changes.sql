WITH sums AS (
    SELECT cost_center, month, $total(amount) AS spent, max($month(received_at)) AS arrived
    FROM newest
    WHERE fact = 'fact_costs'
    GROUP BY cost_center, month
),
turns AS (
    SELECT unnest(generate_series(
        min(month) + INTERVAL 3 MONTH,
        coalesce(max(arrived), max(month)) - INTERVAL 3 MONTH,
        INTERVAL 1 MONTH
    ))::DATE AS turn
    FROM sums
),
sides AS (
    SELECT cost_center, turn,
           coalesce(list(spent) FILTER (month < turn), []) AS earlier,
           coalesce(list(spent) FILTER (month >= turn), []) AS later,
           count(*) = 6 AND min(spent) > 0 AS regular
    FROM turns JOIN sums ON date_diff('month', turn, month) BETWEEN -3 AND 2
    GROUP BY cost_center, turn
)
SELECT cost_center, turn AS month,
       CASE WHEN len(earlier) = 0 AND len(later) = 3 THEN 'started'
            WHEN len(earlier) = 3 AND len(later) = 0 THEN 'stopped'
            WHEN regular AND list_min(later) > 1.2 * list_max(earlier) THEN 'stepped_up'
            WHEN regular AND list_min(earlier) > 1.2 * list_max(later) THEN 'stepped_down'
       END AS change,
       coalesce(list_sum(earlier), 0)::DECIMAL(28, 2) AS amount_before,
       coalesce(list_sum(later), 0)::DECIMAL(28, 2) AS amount_after
FROM sides
WHERE change IS NOT NULL
